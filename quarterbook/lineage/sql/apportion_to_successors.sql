-- FTE passed along the links, one step at a time, until it rests.
-- uses: succession_steps, dated_organisations, best_known
WITH RECURSIVE forward AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS heirs
    FROM succession_steps
    JOIN dated_organisations a ON a.id = source
    JOIN dated_organisations b ON b.id = target
    WHERE b.end_period > a.end_period
), flow AS (
    SELECT series_id, organisation_id, year, quarter, fte::DOUBLE AS fte
    FROM best_known WHERE fte > 0
    UNION ALL
    SELECT series_id, target, year, quarter, sum(fte / heirs)
    FROM flow JOIN forward ON source = organisation_id
    GROUP BY ALL
)
SELECT series_id, organisation_id, year, quarter, sum(fte) AS fte
FROM flow ANTI JOIN forward ON source = organisation_id
GROUP BY ALL
