-- The register with its bounds as periods.
SELECT *, coalesce(start_year * 4 + start_quarter, 0) AS start_period,
    coalesce(end_year * 4 + end_quarter, 2147483647) AS end_period
FROM organisations
