-- The named history rows with their numbers `n`, and the first reason, if any, to reject them.
-- uses: named_history
WITH parsed AS (
    SELECT *,
        list_transform([year, quarter, headcount, fte], lambda text: try_cast(regexp_extract(
            text, '^[\s\v\x85\pZ]*(-?[0-9]{1,9})(\.[0-9]+)?[\s\v\x85\pZ]*$', 1
        ) AS INT)) AS n,
        regexp_replace(
            organisation, replace(' - \p{Nd}{4} iteration ', ' ', '[\s\v\x85\pZ]*'), '', 'g'
        ) AS organisation_name
    FROM named_history
)
SELECT *, CASE
    WHEN year IS NOT NULL AND try_cast(n[1] AS SMALLINT) IS NULL
        THEN 'year is not a number of type smallint'
    WHEN quarter IS NOT NULL AND try_cast(n[2] AS TINYINT) IS NULL
        THEN 'quarter is not a number of type tinyint'
    WHEN headcount IS NOT NULL AND n[3] IS NULL THEN 'headcount is not a number of type int'
    WHEN fte IS NOT NULL AND n[4] IS NULL THEN 'fte is not a number of type int'
    WHEN length(organisation_name) > 200 THEN 'organisation_name is longer than 200 characters'
    WHEN length(original) > 20 THEN 'original is longer than 20 characters'
END AS reason
FROM parsed
