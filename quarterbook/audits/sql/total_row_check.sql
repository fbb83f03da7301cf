-- Each total beside the sum of the other names in its quarter and vintage.
WITH once AS (
    SELECT DISTINCT ON (series_id, year, quarter, original, organisation_name)
        *, organisation_name = 'Total employment' AS is_total
    FROM staff_ledger
    ORDER BY id
)
SELECT series_id, year::INT AS year, quarter::INT AS quarter, original,
    count(*) FILTER (NOT is_total) AS bodies,
    max(headcount) FILTER (is_total) AS total_headcount,
    coalesce(sum(headcount) FILTER (NOT is_total), 0)::BIGINT AS summed_headcount,
    total_headcount - summed_headcount AS headcount_gap,
    max(fte) FILTER (is_total) AS total_fte,
    coalesce(sum(fte) FILTER (NOT is_total), 0)::BIGINT AS summed_fte,
    total_fte - summed_fte AS fte_gap
FROM once
GROUP BY 1, 2, 3, 4
