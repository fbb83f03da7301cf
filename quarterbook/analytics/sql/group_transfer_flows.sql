-- The moves between groups in each quarter.
-- uses: grouped_figures
SELECT series_id, n.year, n.quarter, b.group_id AS from_group_id, n.group_id AS to_group_id,
    count(*) AS moved, sum(n.headcount)::BIGINT AS headcount, sum(n.fte)::BIGINT AS fte
FROM grouped_figures b JOIN grouped_figures n USING (series_id, organisation_id)
WHERE n.period = b.period + 1 AND n.group_id <> b.group_id
GROUP BY ALL
