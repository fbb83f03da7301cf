-- The best-known rows with unmatched names kept apart.
-- uses: preferred_rows
SELECT *, count(*) OVER place AS candidates, id IN (SELECT id FROM preferred_rows) AS in_report
FROM staff_ledger
WINDOW place AS (
    PARTITION BY series_id, year, quarter, organisation_id,
        if(organisation_id IS NULL, organisation_name, NULL)
)
QUALIFY row_number()
    OVER (place ORDER BY original IS DISTINCT FROM 'Restated', organisation_name, id) = 1
