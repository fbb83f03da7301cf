-- The history rows that name a body, with blanks and NA tokens as nulls.
FROM (
    SELECT series_id,
        nullif(nullif(nullif(nullif(COLUMNS(* EXCLUDE series_id), ''), '-'), '..'), 'N/A') AS "\0"
    FROM collated_history
)
WHERE organisation IS NOT NULL
