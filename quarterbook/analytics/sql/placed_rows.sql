-- The ledger rows of a known organisation in a real quarter.
SELECT * REPLACE (year::INT AS year, quarter::INT AS quarter), year::INT * 4 + quarter AS period
FROM staff_ledger
WHERE organisation_id IS NOT NULL AND year IS NOT NULL AND quarter BETWEEN 1 AND 4
