-- The runs of unreported quarters inside each body's history.
-- uses: placed_rows
WITH reported AS (
    SELECT DISTINCT series_id, organisation_id, period FROM placed_rows WHERE headcount IS NOT NULL
), gaps AS (
    SELECT series_id, organisation_id, period + 1 AS from_period,
        lead(period) OVER (PARTITION BY series_id, organisation_id ORDER BY period) - 1 AS to_period
    FROM reported
    QUALIFY from_period <= to_period
)
SELECT *, to_period - from_period + 1 AS quarters, (
    SELECT count(DISTINCT period)::INT FROM reported r
    WHERE r.series_id = gaps.series_id AND period BETWEEN from_period AND to_period
) AS series_quarters
FROM gaps
