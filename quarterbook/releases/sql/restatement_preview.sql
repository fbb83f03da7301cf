-- The restated rows of each sheet that differ from the ledger's original.
-- uses: release_vintage_rows
WITH originals AS (
    SELECT DISTINCT ON (series_id, year, quarter, organisation_name) *
    FROM staff_ledger
    WHERE original = 'Original'
    ORDER BY id
)
SELECT release_id, row_idx, series_id, year, quarter, r.organisation_id, organisation_name,
    o.id AS original_id, o.headcount AS original_headcount, r.headcount AS restated_headcount,
    o.fte AS original_fte, r.fte AS restated_fte
FROM release_vintage_rows r JOIN originals o USING (series_id, year, quarter, organisation_name)
WHERE r.original = 'Restated'
    AND (o.headcount IS DISTINCT FROM r.headcount OR o.fte IS DISTINCT FROM r.fte)
