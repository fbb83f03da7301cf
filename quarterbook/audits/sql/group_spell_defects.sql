-- The runs of a body's lifetime that no spell covers, or several do.
-- uses: dated_organisations, dated_spells
WITH points AS (
    SELECT DISTINCT id, series_id, o.start_period AS born, o.end_period AS ended,
        unnest([o.start_period, s.start_period, s.end_period::BIGINT + 1]) AS point
    FROM dated_organisations o JOIN dated_spells s ON s.organisation_id = o.id
), states AS (
    SELECT *, (
        SELECT least(count(*), 2) FROM dated_spells s
        WHERE s.organisation_id = id AND point BETWEEN start_period AND end_period
    ) AS spells
    FROM points
    WHERE point BETWEEN born AND ended
), turns AS (
    FROM states QUALIFY spells IS DISTINCT FROM lag(spells) OVER (PARTITION BY id ORDER BY point)
)
SELECT id AS organisation_id, series_id, if(spells = 0, 'gap', 'overlap') AS defect,
    point::INT AS from_period,
    coalesce(lead(point) OVER (PARTITION BY id ORDER BY point) - 1, ended)::INT AS to_period
FROM turns
QUALIFY spells <> 1
