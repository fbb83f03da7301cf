-- Every original with every restatement that differs from it.
SELECT o.id AS original_id, r.id AS restated_id, series_id, organisation_id, year::INT AS year,
    quarter::INT AS quarter, o.headcount AS original_headcount, r.headcount AS restated_headcount,
    o.fte AS original_fte, r.fte AS restated_fte
FROM staff_ledger o JOIN staff_ledger r USING (series_id, organisation_id, year, quarter)
WHERE o.original = 'Original' AND r.original = 'Restated'
    AND (o.headcount IS DISTINCT FROM r.headcount OR o.fte IS DISTINCT FROM r.fte)
