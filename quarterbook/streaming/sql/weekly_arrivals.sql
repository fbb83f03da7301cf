-- Files, bytes, publishers and repeated downloads per kind and week.
SELECT kind, date_trunc('week', received_at)::DATE AS week_start, count(*) AS n_files,
    sum(octet_length(content))::BIGINT AS n_bytes, count(DISTINCT series_id) AS n_series,
    count(*) FILTER (download > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, content ORDER BY received_at, source_file)
        AS download
    FROM workbook_files
)
GROUP BY ALL
