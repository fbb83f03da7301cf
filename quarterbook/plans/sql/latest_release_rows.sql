-- The rows appended by loading each series' last listed release.
-- uses: latest_listed_releases, release_verdicts, release_load_guard
SELECT * EXCLUDE storable FROM release_vintage_rows
WHERE release_id IN (
    SELECT release_id
    FROM latest_listed_releases
    JOIN release_verdicts USING (release_id)
    JOIN release_load_guard USING (release_id)
    WHERE failed_check IS NULL AND may_load
)
