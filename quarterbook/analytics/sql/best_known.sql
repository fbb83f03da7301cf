-- One row per body and quarter, without totals.
-- uses: placed_rows
FROM placed_rows
WHERE organisation_name <> 'Total employment'
QUALIFY row_number() OVER (
    PARTITION BY series_id, organisation_id, period
    ORDER BY original IS DISTINCT FROM 'Restated', organisation_name, id
) = 1
