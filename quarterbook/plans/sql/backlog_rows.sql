-- The rows appended by taking each series' valid releases one at a time, in list order.
-- uses: release_verdicts, release_load_guard
WITH RECURSIVE queue AS (
    SELECT v.*, row_number() OVER (PARTITION BY v.series_id ORDER BY entry_idx, release_id) AS turn
    FROM release_verdicts v JOIN release_load_guard USING (release_id)
    WHERE failed_check IS NULL AND may_load
), run AS (
    SELECT DISTINCT series_id, 0::BIGINT AS turn, NULL::BIGINT AS loaded, []::INT[] AS held,
        []::INT[] AS restated
    FROM queue
    UNION ALL
    SELECT series_id, turn, if(loads, release_id, NULL),
        if(loads, held || [new_period, previous_period], held),
        if(loads, restated || [previous_period], restated)
    FROM (
        SELECT q.*, held, restated,
            NOT (list_contains(held, new_period) OR list_contains(restated, previous_period))
                AS loads
        FROM run r JOIN queue q ON q.series_id = r.series_id AND q.turn = r.turn + 1
    )
)
SELECT * EXCLUDE storable FROM release_vintage_rows WHERE release_id IN (SELECT loaded FROM run)
