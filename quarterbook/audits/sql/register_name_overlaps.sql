-- The pairs of bodies that bear one name at once.
-- uses: dated_organisations
SELECT series_id, name, a.id AS first_id, b.id AS second_id,
    greatest(a.start_period, b.start_period) AS from_period,
    least(a.end_period, b.end_period) AS to_period
FROM dated_organisations a JOIN dated_organisations b USING (series_id, name)
WHERE a.id < b.id AND from_period <= to_period
