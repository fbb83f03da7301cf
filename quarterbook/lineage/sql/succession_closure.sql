-- Everything that each body leads to, found breadth first.
-- uses: succession_steps
WITH RECURSIVE reached(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM succession_steps
    UNION ALL
    SELECT DISTINCT r.source, s.target, r.hops + 1
    FROM reached r JOIN succession_steps s ON s.source = r.target
    ANTI JOIN recurring.reached seen ON seen.source = r.source AND seen.target = s.target
)
SELECT source AS ancestor_id, target AS descendant_id, hops,
    target NOT IN (SELECT source FROM succession_steps) AS is_final
FROM reached
