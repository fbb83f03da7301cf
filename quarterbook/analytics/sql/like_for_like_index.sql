-- A chained index over the bodies present in consecutive reported quarters.
-- uses: best_known
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_id ORDER BY period) AS step
    FROM best_known WHERE fte > 0
), links AS (
    SELECT n.series_id, n.year, n.quarter, count(b.fte) AS matched,
        sum(n.fte) FILTER (b.fte IS NOT NULL) / sum(b.fte) AS link_ratio
    FROM ranked n LEFT JOIN ranked b
        ON b.series_id = n.series_id AND b.organisation_id = n.organisation_id
            AND b.step = n.step - 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link_ratio, 1))
    OVER (PARTITION BY series_id ORDER BY year, quarter)
    AS index_value
FROM links
