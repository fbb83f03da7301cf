-- The ledger rows that stand in the way of each release.
-- uses: release_headers
SELECT release_id, series_id,
    (
        SELECT count(*) FROM staff_ledger l
        WHERE l.series_id = m.series_id AND l.year = new_year AND l.quarter = new_quarter
    ) AS new_quarter_rows,
    (
        SELECT count(*) FROM staff_ledger l
        WHERE l.series_id = m.series_id AND l.year = previous_year AND l.quarter = previous_quarter
            AND original = 'Restated'
    ) AS restated_rows,
    new_year + previous_year IS NOT NULL AND NOT EXISTS (
        FROM staff_ledger l
        WHERE l.series_id = m.series_id AND (
            l.year = new_year AND l.quarter = new_quarter
            OR l.year = previous_year AND l.quarter = previous_quarter AND original = 'Restated'
        )
    ) AS may_load
FROM release_manifest m JOIN release_headers USING (release_id)
