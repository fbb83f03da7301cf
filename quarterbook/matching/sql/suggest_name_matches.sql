-- The three closest registered names for each unknown name, from all pairs.
-- uses: plain_names
WITH unknown AS (
    SELECT series_id, organisation_name AS name FROM staff_ledger WHERE organisation_id IS NULL
    EXCEPT SELECT series_id, name FROM organisations
), pairs AS (
    SELECT series_id, u.name AS organisation_name, r.name AS suggested_name,
        levenshtein(u.coded, r.coded)::INT AS distance
    FROM (FROM plain_names SEMI JOIN unknown USING (series_id, name)) u
    JOIN (FROM plain_names SEMI JOIN organisations USING (series_id, name)) r USING (series_id)
)
SELECT series_id, organisation_name,
    row_number()
        OVER (PARTITION BY series_id, organisation_name ORDER BY distance, suggested_name)::INT
        AS choice,
    suggested_name, distance
FROM pairs
WHERE distance <= 4
QUALIFY choice <= 3
