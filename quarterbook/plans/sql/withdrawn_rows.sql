SELECT * EXCLUDE (period, latest), if(period = latest, 'new_quarter', 'restatement') AS reason
FROM (
    SELECT *, max(period) FILTER (original = 'Original') OVER (PARTITION BY series_id) AS latest
    FROM (SELECT *, year::INT * 4 + quarter AS period FROM staff_ledger WHERE quarter BETWEEN 1 AND 4)
)
WHERE period = latest OR (period = latest - 1 AND original = 'Restated')
