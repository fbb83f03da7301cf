-- The names in only one of two consecutive releases of a series.
-- uses: clean_release_rows
WITH rosters AS (
    SELECT series_id, entry_idx, release_id, list(DISTINCT organisation_name) AS names
    FROM clean_release_rows JOIN release_manifest USING (release_id)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(release_id) OVER w AS previous_release_id, lag(names) OVER w AS earlier
    FROM rosters
    WINDOW w AS (PARTITION BY series_id ORDER BY entry_idx, release_id)
)
SELECT series_id, release_id, previous_release_id, name AS organisation_name,
    if(list_contains(names, name), 'added', 'dropped') AS change
FROM steps, unnest(names || earlier) AS listed(name)
WHERE list_contains(names, name) <> list_contains(earlier, name)
