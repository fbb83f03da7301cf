-- A straight line through the logarithm of each body's FTE.
-- uses: best_known
SELECT series_id, organisation_id, count(*) AS quarters, max(period) AS last_period,
    exp(4 * regr_slope(ln(fte), period)) AS annual_factor,
    exp(regr_intercept(ln(fte), period) + regr_slope(ln(fte), period) * (last_period + 4))
        AS projected_fte
FROM best_known
WHERE fte > 0
GROUP BY series_id, organisation_id
HAVING quarters >= 4
