-- The two ledger rows of each data row.
-- uses: clean_release_rows, release_headers, dated_organisations
WITH wide AS (
    FROM clean_release_rows JOIN release_headers USING (release_id)
), long AS (
    SELECT release_id, row_idx, organisation_name, new_year AS year, new_quarter AS quarter,
        [new_headcount, new_fte] AS texts, 'Original' AS original
    FROM wide
    UNION ALL
    SELECT release_id, row_idx, organisation_name, previous_year, previous_quarter,
        [previous_headcount, previous_fte], 'Restated'
    FROM wide
), typed AS (
    SELECT long.*, series_id, list_transform(texts, lambda text: try_cast(
        regexp_extract(text, '^[\s\v\x85\pZ]*(-?[0-9]{1,9})(\.[0-9]+)?[\s\v\x85\pZ]*$', 1) AS INT
    )) AS figures
    FROM long JOIN release_manifest USING (release_id)
)
SELECT series_id, release_id, row_idx, year::SMALLINT AS year, quarter::TINYINT AS quarter,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM dated_organisations o
        WHERE o.series_id = t.series_id AND o.name = t.organisation_name
            AND t.year * 4 + t.quarter BETWEEN start_period AND end_period
    ) AS organisation_id,
    organisation_name, figures[1] AS headcount, figures[2] AS fte, original,
    list_count(texts) = list_count(figures) AND length(organisation_name) <= 200 AS storable
FROM typed t
