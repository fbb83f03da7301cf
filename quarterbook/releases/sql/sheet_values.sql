-- The rows of the listed sheets, with empty cells and NA tokens as nulls.
SELECT release_id, row_idx, list_transform(
    cells,
    lambda c: CASE WHEN c <> '' AND NOT coalesce(list_contains(na_values, c), false) THEN c END
) AS v
FROM release_sheets JOIN release_manifest USING (release_id)
