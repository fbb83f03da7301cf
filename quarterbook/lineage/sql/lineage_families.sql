-- The registered bodies that any chain of links joins to each body.
-- uses: succession_steps
WITH RECURSIVE related AS (
    SELECT id AS origin, id AS relative FROM organisations
    UNION
    SELECT origin, target
    FROM related
    JOIN (FROM succession_steps UNION SELECT target, source FROM succession_steps)
        ON source = relative
)
SELECT o.id AS organisation_id, o.series_id, min(r.id) AS family_id, count(*) AS family_size
FROM related JOIN organisations o ON o.id = origin JOIN organisations r ON r.id = relative
GROUP BY ALL
