-- Each body's peak, deepest fall and longest decline.
-- uses: best_known
WITH steps AS (
    SELECT series_id, organisation_id, n.period, n.fte, max(b.fte)::BIGINT - n.fte AS fall,
        bool_or(b.period = n.period - 1 AND b.fte > n.fte) AS fell
    FROM best_known n JOIN best_known b USING (series_id, organisation_id)
    WHERE b.period <= n.period AND n.fte IS NOT NULL AND b.fte IS NOT NULL
    GROUP BY 1, 2, 3, 4
), runs AS (
    SELECT *, count_if(NOT fell) OVER (PARTITION BY series_id, organisation_id ORDER BY period)
        AS run
    FROM steps
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, organisation_id, run) - 1 AS decline FROM runs
)
SELECT series_id, organisation_id, max(fte) AS peak_fte,
    first(period ORDER BY fte DESC, period) AS peak_period, arg_max(fte, period) AS latest_fte,
    max(fall) AS deepest_fall,
    first(period ORDER BY fall DESC, period) FILTER (fall > 0) AS trough_period,
    max(decline)::INT AS longest_decline
FROM measured
GROUP BY ALL
