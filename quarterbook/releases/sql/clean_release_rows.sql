-- The data rows of each listed sheet. Its name rules are applied one per step.
-- uses: sheet_values
WITH RECURSIVE rules AS (
    SELECT release_id,
        list_transform(coalesce(name_removals, []), lambda text: {'old_text': text, 'new_text': ''})
            || coalesce(name_replacements, []) AS rules
    FROM release_manifest
), listed AS (
    SELECT release_id, row_idx, v, regexp_replace(
        regexp_replace(v[1], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '[\s\v\x85\pZ]*\p{Nd}+$',
        ''
    ) AS listed_name
    FROM sheet_values
    WHERE v[1] IS NOT NULL AND v[3] IS NOT NULL
), steps AS (
    SELECT release_id, row_idx, listed_name AS name, rules FROM listed JOIN rules USING (release_id)
    UNION ALL
    SELECT release_id, row_idx, regexp_replace(
        replace(name, coalesce(rules[1].old_text, ''), coalesce(rules[1].new_text, '')),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ), rules[2:]
    FROM steps
    WHERE len(rules) > 0
)
SELECT release_id, row_idx, listed_name, name AS organisation_name,
    v[3] AS new_headcount, v[4] AS new_fte, v[5] AS previous_headcount, v[6] AS previous_fte
FROM listed JOIN steps USING (release_id, row_idx)
WHERE len(rules) = 0
