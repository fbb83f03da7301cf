-- The last entry in each series' list.
SELECT DISTINCT ON (series_id) series_id, release_id, year, quarter, source_file, sheet_name
FROM release_manifest
ORDER BY entry_idx DESC, release_id DESC
