-- Staff per group and quarter.
-- uses: grouped_figures
SELECT series_id, group_id, year, quarter, count(*) AS members,
    sum(headcount)::BIGINT AS headcount, sum(fte)::BIGINT AS fte
FROM grouped_figures
GROUP BY ALL
