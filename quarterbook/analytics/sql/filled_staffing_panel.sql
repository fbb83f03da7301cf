-- Every quarter between a body's first and last FTE.
-- uses: best_known
WITH seen AS (
    FROM best_known WHERE fte IS NOT NULL
), calendar AS (
    SELECT series_id, organisation_id, unnest(generate_series(min(period), max(period)))::INT AS p
    FROM seen GROUP BY series_id, organisation_id
)
SELECT c.series_id, c.organisation_id, (p - 1) // 4 AS year, (p - 1) % 4 + 1 AS quarter,
    b.period = p AS observed, b.fte AS carried_fte, p - b.period AS age,
    if(b.period = p, b.fte, b.fte + (a.fte::DOUBLE - b.fte) * age / (a.period - b.period))
        AS interpolated_fte
FROM calendar c
ASOF JOIN seen b
    ON b.series_id = c.series_id AND b.organisation_id = c.organisation_id AND p >= b.period
ASOF JOIN seen a
    ON a.series_id = c.series_id AND a.organisation_id = c.organisation_id AND p <= a.period
