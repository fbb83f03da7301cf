-- Published FTE by latest group and organisation, with quarters as columns.
-- uses: published_report
SELECT series_id, latest_departmental_group, latest_organisation, year::INT AS year,
    sum(fte) FILTER (quarter = 1)::BIGINT AS fte_q1,
    sum(fte) FILTER (quarter = 2)::BIGINT AS fte_q2,
    sum(fte) FILTER (quarter = 3)::BIGINT AS fte_q3,
    sum(fte) FILTER (quarter = 4)::BIGINT AS fte_q4,
    count(DISTINCT organisation) AS reported_names
FROM published_report
WHERE organisation <> 'Total employment' AND year IS NOT NULL AND quarter BETWEEN 1 AND 4
GROUP BY ALL
