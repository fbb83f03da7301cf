-- How many cells or names each declared rule matches.
-- uses: clean_release_rows
WITH declared AS (
    SELECT release_id, 'na_value' AS rule_kind, unnest(na_values) AS rule_text FROM release_manifest
    UNION SELECT release_id, 'removal', unnest(name_removals) FROM release_manifest
    UNION SELECT release_id, 'replacement', unnest(name_replacements).old_text FROM release_manifest
), all_cells AS (
    SELECT release_id, unnest(cells) AS text FROM release_sheets
)
SELECT d.*, CASE rule_kind
    WHEN 'na_value' THEN (
        SELECT count(*) FROM all_cells c WHERE c.release_id = d.release_id AND text = rule_text
    )
    ELSE (
        SELECT count(*) FROM clean_release_rows r
        WHERE r.release_id = d.release_id AND contains(listed_name, rule_text)
    )
END AS hits
FROM declared d
WHERE rule_text <> '' AND release_id IN (SELECT release_id FROM release_sheets)
