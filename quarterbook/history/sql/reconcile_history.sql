-- The keys and cells in which the history and the ledger differ.
-- uses: compared_keys
SELECT series_id, year, quarter, organisation, original, 'mismatch' AS status,
    cell[1] AS column_name, cell[2] AS left_value, cell[3] AS right_value
FROM compared_keys, unnest(mismatches) AS cells(cell)
UNION ALL BY NAME
SELECT * EXCLUDE mismatches FROM compared_keys WHERE status NOT IN ('equal', 'different')
