-- Staff per group and quarter, with the group's share of its series.
-- uses: group_totals
SELECT *, fte / nullif(sum(fte) OVER (PARTITION BY series_id, year, quarter), 0) AS fte_share
FROM group_totals
