-- The rows per series and quarter that fit a database table.
SELECT series_id, year::INT AS year, quarter::INT AS quarter, count(*) AS n_rows,
    count(*) FILTER (original = 'Restated') AS restated_rows,
    count(*) FILTER (organisation_id IS NULL) AS unresolved_rows
FROM staff_ledger
WHERE length(organisation_name) <= 200 AND coalesce(length(original), 0) <= 20
GROUP BY ALL
