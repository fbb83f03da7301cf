-- The stored successors that the links contradict, and the bodies that have none.
-- uses: succession_steps
WITH RECURSIVE exits AS (
    SELECT o.id, o.name, count(t.id) AS successors, min(t.id) AS next_id
    FROM organisations o
    LEFT JOIN (succession_steps s JOIN organisations t ON t.id = s.target) ON s.source = o.id
    GROUP BY ALL
), visited AS (
    SELECT id AS origin, id FROM organisations
    UNION
    SELECT origin, next_id FROM visited JOIN exits USING (id) WHERE successors = 1
), stops AS (
    SELECT origin, exits.* FROM visited JOIN exits USING (id) WHERE successors <> 1
)
SELECT DISTINCT o.id AS organisation_id,
    if(l.organisation_id IS NULL, 'missing', 'stale') AS problem,
    latest_organisation_name AS stored_name,
    if(successors = 0, stops.name, 'Indeterminate') AS expected_name,
    stops.id AS last_determinate_id
FROM organisations o
LEFT JOIN stops ON origin = o.id
LEFT JOIN latest_successors l ON l.organisation_id = o.id
WHERE problem = 'missing'
    OR stored_name IS DISTINCT FROM expected_name AND stored_name IS DISTINCT
    FROM 'Non-civil service'
