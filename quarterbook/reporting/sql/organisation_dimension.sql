-- Each organisation with each of its flags and spells.
-- uses: dated_spells
SELECT body.id AS organisation_id, series_id, name, type AS organisation_type, is_core_department,
    group_id, group_name, group_short_name,
    coalesce(start_period, 0) AS start_period, coalesce(end_period, 2147483647) AS end_period
FROM organisations body
LEFT JOIN core_flags flag ON flag.organisation_id = body.id
LEFT JOIN dated_spells spell ON spell.organisation_id = body.id
