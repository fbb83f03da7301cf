-- Staff per family and quarter.
-- uses: lineage_families, best_known
WITH totals AS (
    SELECT k.series_id, coalesce(family_id, organisation_id) AS family_id, year, quarter, period,
        count(*) AS members, coalesce(sum(headcount), 0)::BIGINT AS headcount,
        coalesce(sum(fte), 0)::BIGINT AS fte
    FROM best_known k LEFT JOIN lineage_families USING (organisation_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT n.* EXCLUDE period, n.fte - b.fte AS fte_change
FROM totals n LEFT JOIN totals b
    ON b.series_id = n.series_id AND b.family_id = n.family_id AND b.period = n.period - 1
