-- The best-known figures, nulls as 0, each in exactly one group.
-- uses: best_known, dated_spells
SELECT * REPLACE (coalesce(headcount, 0) AS headcount, coalesce(fte, 0)::BIGINT AS fte), (
    SELECT group_id FROM dated_spells s
    WHERE s.organisation_id = k.organisation_id AND group_id IS NOT NULL
        AND k.period BETWEEN start_period AND end_period
    ORDER BY start_period DESC, group_id
    LIMIT 1
) AS group_id
FROM best_known k
