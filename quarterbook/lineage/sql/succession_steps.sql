-- The distinct successions, without closures and self-links.
SELECT DISTINCT predecessor_id AS source, successor_id AS target
FROM organisation_links
WHERE predecessor_id <> successor_id
