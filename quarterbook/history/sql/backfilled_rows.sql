-- The ledger, without ids, that the history gives.
-- uses: judged_history, dated_organisations
SELECT series_id, n[1]::SMALLINT AS year, n[2]::TINYINT AS quarter,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM dated_organisations o
        WHERE o.series_id = h.series_id AND o.name = h.organisation_name
            AND n[1]::BIGINT * 4 + n[2] BETWEEN start_period AND end_period
    ) AS organisation_id,
    organisation_name, n[3] AS headcount, n[4] AS fte, original
FROM judged_history h
WHERE reason IS NULL
