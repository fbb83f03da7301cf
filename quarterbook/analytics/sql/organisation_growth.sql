-- FTE with its quarterly and yearly change and its annual mean.
-- uses: best_known
SELECT series_id, organisation_id, n.year, n.quarter, n.fte,
    n.fte::BIGINT - max(b.fte) FILTER (b.period = n.period - 1) AS quarter_change,
    n.fte::BIGINT - max(b.fte) FILTER (b.period = n.period - 4) AS year_change,
    year_change / max(b.fte) FILTER (b.period = n.period - 4 AND b.fte > 0) AS year_rate,
    if(count(b.fte) FILTER (b.period > n.period - 4) = 4,
        avg(b.fte) FILTER (b.period > n.period - 4), NULL) AS annual_mean
FROM best_known n JOIN best_known b USING (series_id, organisation_id)
WHERE b.period BETWEEN n.period - 4 AND n.period
GROUP BY 1, 2, 3, 4, 5
