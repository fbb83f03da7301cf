-- Every ledger row with the lookup rows that apply to it.
-- uses: organisation_dimension
SELECT l.*, organisation_type, is_core_department, group_short_name, group_label, type_label,
    of_body, of_group
FROM staff_ledger l
LEFT JOIN label_rules USING (organisation_name)
LEFT JOIN (
    organisation_dimension d
    LEFT JOIN latest_successors of_body ON of_body.organisation_id = d.organisation_id
    LEFT JOIN latest_successors of_group ON of_group.organisation_id = d.group_id
) ON d.organisation_id = l.organisation_id
    AND year::INT * 4 + quarter BETWEEN start_period AND end_period
