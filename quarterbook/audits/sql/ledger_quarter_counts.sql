-- The ledger's rows per series and quarter.
SELECT series_id, year::INT AS year, quarter::INT AS quarter, count(*) AS n_rows,
    count(*) FILTER (original = 'Restated') AS restated_rows,
    count(*) - count(organisation_id) AS unresolved_rows
FROM staff_ledger
GROUP BY ALL
