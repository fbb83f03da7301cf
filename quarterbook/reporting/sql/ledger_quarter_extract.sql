-- All of 2023 Q1, and the restatement of 2022 Q4.
SELECT 'new' AS request, * FROM staff_ledger WHERE year = 2023 AND quarter = 1
UNION ALL
SELECT 'previous', * FROM staff_ledger WHERE year = 2022 AND quarter = 4 AND original = 'Restated'
