-- The published figures with every subtotal of group, type and core flag.
-- uses: published_report
SELECT series_id, year::INT AS year, quarter::INT AS quarter,
    grouping(departmental_group, organisation_type, core_department)::INT AS rolled_up,
    departmental_group, organisation_type, core_department,
    count(*) AS n_rows, sum(headcount)::BIGINT AS headcount, sum(fte)::BIGINT AS fte
FROM published_report
WHERE organisation <> 'Total employment'
GROUP BY series_id, year, quarter, CUBE (departmental_group, organisation_type, core_department)
