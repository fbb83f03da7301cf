-- The ledger, without ids, once the last valid release for each slice has replaced that slice.
-- uses: release_verdicts
WITH winning AS (
    SELECT r.* EXCLUDE (row_idx, storable)
    FROM release_vintage_rows r JOIN release_verdicts USING (release_id)
    WHERE failed_check IS NULL
    QUALIFY rank() OVER (
        PARTITION BY r.series_id, year, quarter, original ORDER BY entry_idx DESC, release_id DESC
    ) = 1
)
FROM winning
UNION ALL BY NAME
SELECT * EXCLUDE id FROM staff_ledger ANTI JOIN winning USING (series_id, year, quarter, original)
