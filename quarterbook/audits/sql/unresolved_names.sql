-- The unmatched ledger names by reason.
-- uses: dated_organisations
WITH judged AS (
    SELECT l.id, l.series_id, organisation_name, headcount, year::INT * 4 + quarter AS period,
        count(o.id) AS named,
        count(*) FILTER (year::INT * 4 + quarter BETWEEN start_period AND end_period) AS valid
    FROM staff_ledger l
    LEFT JOIN dated_organisations o ON o.series_id = l.series_id AND o.name = l.organisation_name
    WHERE organisation_id IS NULL
    GROUP BY ALL
)
SELECT series_id, organisation_name,
    CASE
        WHEN named = 0 THEN 'unknown_name'
        WHEN period IS NULL THEN 'no_period'
        WHEN valid = 0 THEN 'outside_validity'
        WHEN valid > 1 THEN 'ambiguous'
        ELSE 'now_resolvable'
    END AS reason,
    count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period,
    max(headcount) AS max_headcount
FROM judged
GROUP BY ALL
