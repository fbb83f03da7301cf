-- The published report.
-- uses: described_rows, preferred_rows
SELECT id, series_id, year, quarter, organisation_name AS organisation, organisation_type,
    coalesce(group_label, group_short_name) AS departmental_group,
    if(is_core_department = 1, 'Y', 'N') AS core_department,
    of_body.latest_organisation_name AS latest_organisation,
    coalesce(group_label, of_group.latest_organisation_short_name) AS latest_departmental_group,
    original, headcount, fte
FROM described_rows SEMI JOIN preferred_rows USING (id)
