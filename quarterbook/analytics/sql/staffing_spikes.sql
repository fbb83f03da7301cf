-- The headcounts that are three times above or below both neighbours.
-- uses: best_known
SELECT n.id, series_id, organisation_id, n.year, n.quarter,
    b.headcount AS headcount_before, n.headcount, a.headcount AS headcount_after,
    if(n.headcount > b.headcount, 'up', 'down') AS direction
FROM best_known n
JOIN best_known b USING (series_id, organisation_id)
JOIN best_known a USING (series_id, organisation_id)
WHERE b.period = n.period - 1 AND a.period = n.period + 1
    AND b.headcount > 0 AND n.headcount > 0 AND a.headcount > 0
    AND (n.headcount >= 3 * greatest(b.headcount, a.headcount)::BIGINT
        OR 3 * n.headcount::BIGINT <= least(b.headcount, a.headcount))
