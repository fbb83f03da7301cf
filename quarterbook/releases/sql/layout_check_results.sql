-- Whether each listed sheet passes each layout check.
-- uses: release_headers, clean_release_rows
WITH ends AS (
    SELECT release_id, min(row_idx) AS first_row, arg_max(listed_name, row_idx) AS last_name
    FROM clean_release_rows
    GROUP BY release_id
), checks AS (
    SELECT release_id,
        starts_with(title, expected_title) IS TRUE AS title,
        (first_group = expected_first_group) IS TRUE AS first_group,
        (new_year = year AND new_quarter = quarter) IS TRUE AS period,
        previous_year IS NOT NULL AS previous_period,
        headers IS NOT DISTINCT FROM
            ['Headcount', 'Full Time Equivalent', 'Headcount', 'Full Time Equivalent'] AS headers,
        (first_row >= 5) IS TRUE AS first_data_row,
        (last_name = 'Total employment') IS TRUE AS last_data_row
    FROM release_manifest JOIN release_headers USING (release_id) LEFT JOIN ends USING (release_id)
)
UNPIVOT checks ON COLUMNS(* EXCLUDE release_id) INTO NAME check_name VALUE passed
