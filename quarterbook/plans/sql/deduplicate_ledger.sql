-- One row per set of copies.
SELECT min(id) AS id, series_id, year, quarter, organisation_id, organisation_name, headcount, fte,
    original, count(*) AS copies,
    count(*) OVER (PARTITION BY series_id, year, quarter, organisation_name, original) > 1
        AS conflicting
FROM staff_ledger
GROUP BY series_id, year, quarter, organisation_id, organisation_name, headcount, fte, original
