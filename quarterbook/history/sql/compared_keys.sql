-- Every key of the history or the legacy report, with its status and the cells that differ.
-- uses: named_history, legacy_report
WITH old AS (
    SELECT series_id, regexp_replace(year, '\.0$', '') AS year,
        regexp_replace(quarter, '\.0$', '') AS quarter, organisation, original, count(*) AS n,
        any_value([
            regexp_replace(headcount, '\.0$', ''), regexp_replace(fte, '\.0$', ''),
            organisation_type,
            departmental_group, latest_organisation, latest_departmental_group
        ]) AS cells
    FROM named_history
    GROUP BY 1, 2, 3, 4, 5
), styled AS (
    SELECT r.*, concat(organisation, list_filter(
            own.iterations,
            lambda era: year >= coalesce(era.from_year, year)
                AND year <= coalesce(era.to_year, year)
        )[1].suffix) AS name,
        latest_organisation || coalesce(later.latest_suffix, '') AS latest
    FROM legacy_report r
    LEFT JOIN label_rules own ON own.organisation_name = r.organisation
    LEFT JOIN label_rules later ON later.organisation_name = r.latest_organisation
    WHERE series_id IN (SELECT series_id FROM collated_history)
), new AS (
    SELECT series_id, year::VARCHAR AS year, quarter::VARCHAR AS quarter, name AS organisation,
        original, count(*) AS n,
        any_value([
            headcount::VARCHAR, fte::VARCHAR, organisation_type, departmental_group,
            if(latest = 'Non-civil service', name, latest), latest_departmental_group
        ]) AS cells
    FROM styled
    GROUP BY 1, 2, 3, 4, 5
)
SELECT coalesce(old.series_id, new.series_id) AS series_id, coalesce(old.year, new.year) AS year,
    coalesce(old.quarter, new.quarter) AS quarter,
    coalesce(old.organisation, new.organisation) AS organisation,
    coalesce(old.original, new.original) AS original,
    list_filter(
        list_zip([
            'headcount', 'fte', 'organisation_type', 'departmental_group', 'latest_organisation',
            'latest_departmental_group'
        ], old.cells, new.cells),
        lambda cell: old.n = 1 AND new.n = 1 AND cell[2] IS DISTINCT FROM cell[3]
    ) AS mismatches,
    CASE
        WHEN old.n > 1 OR new.n > 1 THEN 'duplicate_key'
        WHEN new.n IS NULL THEN 'left_only'
        WHEN old.n IS NULL THEN 'right_only'
        WHEN old.cells IS DISTINCT FROM new.cells THEN 'different'
        ELSE 'equal'
    END AS status
FROM old FULL JOIN new ON old.series_id = new.series_id AND old.organisation = new.organisation
    AND old.year IS NOT DISTINCT FROM new.year AND old.quarter IS NOT DISTINCT FROM new.quarter
    AND old.original IS NOT DISTINCT FROM new.original
