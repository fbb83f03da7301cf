-- The names and figures in which a reissue differs from the issue before it.
-- uses: clean_release_rows
WITH reissues AS (
    SELECT series_id, release_id, lag(release_id) OVER (
        PARTITION BY series_id, year, quarter ORDER BY entry_idx, release_id
    ) AS previous_release_id
    FROM release_manifest SEMI JOIN release_sheets USING (release_id)
    WHERE year IS NOT NULL AND quarter IS NOT NULL
    QUALIFY previous_release_id IS NOT NULL
), listings AS (
    SELECT release_id AS sheet_id, organisation_name,
        [new_headcount, new_fte, previous_headcount, previous_fte] AS figures
    FROM clean_release_rows
), names AS (
    SELECT series_id, release_id, previous_release_id, organisation_name,
        list(figures) FILTER (sheet_id = previous_release_id) AS earlier,
        list(figures) FILTER (sheet_id = release_id) AS later
    FROM reissues JOIN listings ON sheet_id IN (release_id, previous_release_id)
    GROUP BY ALL
)
SELECT names.* EXCLUDE (earlier, later), 'changed' AS change,
    ['new_headcount', 'new_fte', 'previous_headcount', 'previous_fte'][i] AS column_name,
    earlier[1][i] AS earlier_value, later[1][i] AS reissued_value
FROM names, range(1, 5) AS figures(i)
WHERE len(earlier) = 1 AND len(later) = 1 AND earlier_value IS DISTINCT FROM reissued_value
UNION ALL BY NAME
SELECT * EXCLUDE (earlier, later), CASE
    WHEN len(earlier) > 1 OR len(later) > 1 THEN 'repeated'
    WHEN later IS NULL THEN 'dropped'
    WHEN earlier IS NULL THEN 'added'
END AS change
FROM names
WHERE change IS NOT NULL
