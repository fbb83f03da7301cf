-- The ledger names that chains of at most two edits join, from all pairs.
-- uses: plain_names
WITH RECURSIVE loaded AS (
    SELECT l.series_id, name, coded, count(*) AS n_rows
    FROM staff_ledger l JOIN plain_names p ON p.series_id = l.series_id AND name = organisation_name
    GROUP BY ALL
), neighbours AS MATERIALIZED (
    SELECT series_id, a.name, b.name AS neighbour
    FROM loaded a JOIN loaded b USING (series_id)
    WHERE levenshtein(a.coded, b.coded) <= 2
), chained AS (
    SELECT series_id, name AS origin, n_rows AS origin_rows, name FROM loaded
    UNION
    SELECT series_id, origin, origin_rows, neighbour
    FROM chained JOIN neighbours USING (series_id, name)
)
SELECT series_id, origin AS organisation_name, origin_rows AS n_rows,
    first(name ORDER BY loaded.n_rows DESC, name) AS standard_name, count(*) AS cluster_size
FROM chained JOIN loaded USING (series_id, name)
GROUP BY 1, 2, 3
