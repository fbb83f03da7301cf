-- The unbroken runs of each body in each group.
-- uses: dated_spells
WITH spells AS (
    FROM dated_spells
    WHERE organisation_id IS NOT NULL AND group_id IS NOT NULL AND start_period <= end_period
), openings AS (
    SELECT DISTINCT organisation_id, group_id, start_period FROM spells a
    WHERE NOT EXISTS (
        FROM spells b
        WHERE b.organisation_id = a.organisation_id AND b.group_id = a.group_id
            AND a.start_period - 1 BETWEEN b.start_period AND b.end_period
    )
)
SELECT s.organisation_id, s.group_id, o.start_period, max(end_period) AS end_period,
    count(*) AS merged_rows
FROM spells s ASOF JOIN openings o
    ON o.organisation_id = s.organisation_id AND o.group_id = s.group_id
    AND s.start_period >= o.start_period
GROUP BY ALL
