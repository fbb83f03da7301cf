-- The unmatched ledger rows that exactly one register entry now fits.
-- uses: dated_organisations
SELECT l.* REPLACE (o.id AS organisation_id)
FROM staff_ledger l
JOIN dated_organisations o ON o.series_id = l.series_id AND o.name = l.organisation_name
    AND year::INT * 4 + quarter BETWEEN start_period AND end_period
WHERE l.organisation_id IS NULL
QUALIFY count(*) OVER (PARTITION BY l.id) = 1
