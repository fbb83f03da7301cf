-- The original and restated headcount of each body and quarter that has both.
-- uses: placed_rows
WITH firsts AS (
    SELECT DISTINCT ON (series_id, organisation_id, period, original) *
    FROM placed_rows
    WHERE organisation_name <> 'Total employment' AND headcount IS NOT NULL
    ORDER BY id
)
SELECT series_id, organisation_id, year, quarter, o.headcount::BIGINT AS first_published,
    r.headcount::BIGINT - o.headcount AS revision
FROM firsts o JOIN firsts r USING (series_id, organisation_id, year, quarter)
WHERE o.original = 'Original' AND r.original = 'Restated'
