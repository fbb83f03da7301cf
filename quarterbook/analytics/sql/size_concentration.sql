-- The spread of FTE over the bodies of each series and quarter.
-- uses: best_known
SELECT series_id, year, quarter, count(*) AS bodies, sum(fte)::BIGINT AS total_fte,
    median(fte::DOUBLE) AS median_fte, list_sum(max(fte, 5)) / total_fte AS top5_share,
    sum(fte::DOUBLE * fte) / total_fte / total_fte AS concentration
FROM best_known
WHERE fte > 0
GROUP BY series_id, year, quarter
