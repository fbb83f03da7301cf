-- What becomes of each manifest entry when the backlog is loaded.
-- uses: backlog_rows
SELECT m.release_id, m.series_id,
    CASE
        WHEN v.release_id IS NULL THEN 'no_sheet'
        WHEN failed_check IS NOT NULL THEN 'invalid'
        WHEN r.release_id IS NULL THEN 'already_loaded'
        ELSE 'loaded'
    END AS status,
    failed_check,
    count(*) FILTER (original = 'Original') AS original_rows,
    count(*) FILTER (original = 'Restated') AS restated_rows,
    count(*) FILTER (original = 'Original' AND organisation_id IS NULL) AS unresolved_rows
FROM release_manifest m
LEFT JOIN release_verdicts v ON v.release_id = m.release_id
LEFT JOIN backlog_rows r ON r.release_id = m.release_id
GROUP BY ALL
