-- The figures as they stood after the release for 2022 Q4, beside today's.
-- uses: placed_rows, preferred_rows
WITH known AS (
    SELECT DISTINCT ON (series_id, organisation_id, period) *
    FROM placed_rows
    WHERE period + if(original = 'Restated', 1, 0) <= 2022 * 4 + 4
    ORDER BY original IS DISTINCT FROM 'Restated', organisation_name, id
)
SELECT k.id, series_id, organisation_id, k.year, k.quarter, k.original, k.headcount, k.fte,
    p.headcount AS current_headcount, p.fte AS current_fte
FROM known k JOIN preferred_rows p USING (series_id, organisation_id, year, quarter)
