-- Whether each listed sheet passes each content check.
-- uses: cleaning_rule_usage, release_vintage_rows
WITH failures AS (
    SELECT release_id, rule_kind || 's_used' AS check_name FROM cleaning_rule_usage WHERE hits = 0
    UNION SELECT release_id, 'storable' FROM release_vintage_rows WHERE NOT storable
    UNION SELECT release_id, 'measures_present' FROM clean_release_rows
        WHERE new_headcount IS NULL AND new_fte IS NULL
), checks AS (
    SELECT release_id, unnest(
        ['replacements_used', 'removals_used', 'na_values_used', 'measures_present', 'storable']
    ) AS check_name
    FROM release_manifest SEMI JOIN release_sheets USING (release_id)
)
SELECT checks.*, failures.release_id IS NULL AS passed
FROM checks LEFT JOIN failures USING (release_id, check_name)
