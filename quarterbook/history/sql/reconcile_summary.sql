-- The keys per series and status, and the mismatches per column.
-- uses: reconcile_history
SELECT series_id, status, column_name, count(*) AS n
FROM reconcile_history WHERE status = 'mismatch' GROUP BY ALL
UNION ALL
SELECT series_id, status, NULL, count(*) FROM compared_keys GROUP BY series_id, status
