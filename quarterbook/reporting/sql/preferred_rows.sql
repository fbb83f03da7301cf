-- The best-known ledger row per series, organisation id and quarter.
SELECT DISTINCT ON (series_id, organisation_id, year, quarter) *
FROM staff_ledger
ORDER BY original IS DISTINCT FROM 'Restated', organisation_name, id
