-- FTE with its centred trend and seasonal factor.
-- uses: best_known
WITH trended AS (
    SELECT series_id, organisation_id, n.year, n.quarter, n.fte,
        if(count(*) = 5, sum(b.fte::BIGINT * if(abs(b.period - n.period) = 2, 1, 2)) / 8, NULL)
            AS trend
    FROM best_known n JOIN best_known b USING (series_id, organisation_id)
    WHERE abs(b.period - n.period) <= 2 AND n.fte > 0 AND b.fte > 0
    GROUP BY 1, 2, 3, 4, 5
), seasons AS (
    SELECT series_id, organisation_id, quarter,
        avg(fte / trend) / avg(avg(fte / trend)) OVER body AS seasonal_factor
    FROM trended
    WHERE trend IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW body AS (PARTITION BY series_id, organisation_id)
    QUALIFY count(*) OVER body = 4
)
SELECT trended.*, seasonal_factor, fte / seasonal_factor AS adjusted_fte
FROM trended LEFT JOIN seasons USING (series_id, organisation_id, quarter)
