-- Each series' quarters from its first listed one to its last.
WITH entries AS (
    SELECT *, year * 4 + quarter AS period FROM release_manifest
    WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4
), calendar AS (
    SELECT series_id, unnest(generate_series(min(period), max(period))) AS period
    FROM entries GROUP BY series_id
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, period) AS n FROM entries
    QUALIFY row_number() OVER (PARTITION BY series_id, period ORDER BY entry_idx, release_id) = 1
)
SELECT series_id, ((period - 1) // 4)::INT AS year, ((period - 1) % 4 + 1)::INT AS quarter,
    coalesce(n, 0) AS entries, release_id AS first_release_id,
    (listed_at::DATE - last_day(make_date(f.year, f.quarter * 3, 1)))::INT AS lag_days,
    CASE WHEN n > 0 THEN EXISTS (
        FROM entries e
        WHERE e.series_id = f.series_id AND e.period > f.period AND e.entry_idx < f.entry_idx
    ) END AS out_of_order
FROM calendar LEFT JOIN firsts f USING (series_id, period)
