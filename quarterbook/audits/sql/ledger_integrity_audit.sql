-- Each problem of each ledger row.
-- uses: dated_organisations, dated_spells
WITH dated AS (
    SELECT *, if(quarter BETWEEN 1 AND 4, year::INT * 4 + quarter, NULL) AS period FROM staff_ledger
), flags AS (
    SELECT l.id, l.series_id,
        period IS NULL AS bad_period,
        coalesce(original, '') NOT IN ('Original', 'Restated') AS bad_vintage,
        headcount IS NULL AND fte IS NULL AS no_figures,
        headcount < 0 OR fte < 0 AS negative_figure,
        fte > headcount AS fte_above_headcount,
        count(*) OVER (PARTITION BY l.series_id, year, quarter, organisation_name, original) > 1
            AS repeated_key,
        organisation_id IS NOT NULL AND o.id IS NULL AS unknown_organisation,
        period NOT BETWEEN o.start_period AND o.end_period AS outside_validity,
        (
            SELECT NOT bool_or(l.period BETWEEN s.start_period AND s.end_period)
            FROM dated_spells s WHERE s.organisation_id = o.id
        ) AS outside_spells
    FROM dated l LEFT JOIN dated_organisations o ON o.id = l.organisation_id
)
SELECT id, series_id, problem
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (id, series_id)) INTO NAME problem VALUE applies)
WHERE applies
