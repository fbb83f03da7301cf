-- Each listed sheet with its quarters and the first check that it fails.
-- uses: layout_check_results, content_check_results
WITH failures AS (
    SELECT release_id, arg_min(check_name, list_position([
        'title', 'first_group', 'previous_period', 'period', 'headers', 'first_data_row',
        'last_data_row', 'replacements_used', 'removals_used', 'na_values_used',
        'measures_present', 'storable'
    ], check_name)) AS failed_check
    FROM (FROM layout_check_results UNION ALL FROM content_check_results)
    WHERE NOT passed
    GROUP BY release_id
)
SELECT release_id, series_id, entry_idx, failed_check,
    new_year * 4 + new_quarter AS new_period,
    previous_year * 4 + previous_quarter AS previous_period
FROM release_manifest JOIN release_headers USING (release_id) LEFT JOIN failures USING (release_id)
