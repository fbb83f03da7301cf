-- The history rows that do not fit the ledger.
-- uses: judged_history
SELECT series_id, year, quarter, organisation, headcount, fte, original, reason
FROM judged_history
WHERE reason IS NOT NULL
