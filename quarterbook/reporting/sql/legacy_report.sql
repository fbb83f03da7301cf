-- Every vintage in the conventions of the hand-kept history.
-- uses: described_rows
SELECT id, series_id, year, quarter, organisation_name AS organisation, headcount, fte, original,
    coalesce(type_label, organisation_type) AS organisation_type,
    coalesce(group_label, group_short_name) AS departmental_group,
    CASE of_body.latest_organisation_name
        WHEN 'Indeterminate' THEN of_body.latest_determinate_organisation_name
        ELSE of_body.latest_organisation_name
    END AS latest_organisation,
    coalesce(group_label, CASE of_group.latest_organisation_name
        WHEN 'Indeterminate' THEN of_group.latest_determinate_organisation_short_name
        ELSE of_group.latest_organisation_short_name
    END) AS latest_departmental_group
FROM described_rows
