-- Each group's change in FTE between adjoining quarters, by cause.
-- uses: grouped_figures
WITH moves AS (
    SELECT series_id, period, b.group_id AS old_group, n.group_id AS new_group,
        b.fte AS old_fte, n.fte AS new_fte
    FROM (SELECT * REPLACE (period + 1 AS period) FROM grouped_figures) b
    FULL JOIN grouped_figures n USING (series_id, organisation_id, period)
), sides AS (
    SELECT *, new_group AS group_id, true AS is_in,
        old_fte IS NOT NULL AND old_group IS NOT DISTINCT FROM new_group AS was_in
    FROM moves WHERE new_fte IS NOT NULL
    UNION ALL
    SELECT *, old_group, false, true
    FROM moves WHERE old_fte IS NOT NULL
        AND (new_fte IS NULL OR old_group IS DISTINCT FROM new_group)
), comparable AS (
    SELECT series_id, period FROM grouped_figures
    INTERSECT SELECT series_id, period + 1 FROM grouped_figures
)
SELECT series_id, group_id, (period - 1) // 4 AS year, (period - 1) % 4 + 1 AS quarter,
    sum(if(was_in, old_fte, 0))::BIGINT AS opening,
    sum(if(was_in AND is_in, new_fte - old_fte, 0))::BIGINT AS organic,
    sum(if(NOT was_in AND old_fte IS NOT NULL, new_fte, 0))::BIGINT AS moved_in,
    sum(if(old_fte IS NULL, new_fte, 0))::BIGINT AS entered,
    sum(if(NOT is_in AND new_fte IS NOT NULL, old_fte, 0))::BIGINT AS moved_out,
    sum(if(new_fte IS NULL, old_fte, 0))::BIGINT AS exited,
    sum(if(is_in, new_fte, 0))::BIGINT AS closing
FROM sides SEMI JOIN comparable USING (series_id, period)
GROUP BY series_id, group_id, period
