-- What a load would silently drop, blank out, repeat or leave unmatched.
-- uses: release_vintage_rows
SELECT release_id, row_idx, 'dropped_figures' AS warning, NULL::VARCHAR AS organisation_name
FROM sheet_values
WHERE row_idx >= 5 AND v[1] IS NOT NULL AND v[3] IS NULL AND coalesce(v[4], v[5], v[6]) IS NOT NULL
UNION ALL
SELECT release_id, 2, 'period_gap', NULL
FROM release_headers SEMI JOIN release_manifest USING (release_id)
WHERE new_year * 4 + new_quarter <> previous_year * 4 + previous_quarter + 1
UNION ALL
SELECT release_id, row_idx, 'empty_restatement', organisation_name
FROM clean_release_rows
WHERE previous_headcount IS NULL AND previous_fte IS NULL
UNION ALL
SELECT release_id, row_idx, 'repeated_name', organisation_name
FROM clean_release_rows
QUALIFY row_number() OVER (PARTITION BY release_id, organisation_name ORDER BY row_idx) > 1
UNION ALL
SELECT release_id, row_idx, if(original = 'Original', 'unresolved_new', 'unresolved_previous'),
    organisation_name
FROM release_vintage_rows
WHERE quarter IS NOT NULL AND organisation_id IS NULL
