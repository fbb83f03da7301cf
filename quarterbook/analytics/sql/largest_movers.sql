-- The ten largest yearly rises and falls per quarter.
-- uses: best_known
WITH changes AS (
    SELECT n.*, n.fte::BIGINT - b.fte AS fte_change
    FROM best_known n JOIN best_known b USING (series_id, organisation_id)
    WHERE b.period = n.period - 4 AND n.fte <> b.fte
)
SELECT year, quarter, if(fte_change > 0, 'rise', 'fall') AS direction,
    row_number() OVER (
        PARTITION BY period, fte_change > 0 ORDER BY abs(fte_change) DESC, organisation_id,
        series_id
    )::INT AS place,
    series_id, organisation_id, organisation_name, fte, fte_change
FROM changes
QUALIFY place <= 10
