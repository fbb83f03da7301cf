-- uses: lowered_texts
-- Each document's log10 probability by smoothed word counts. The empty word stands for its end.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
        unnest(list_append(spaced_words, '')) AS token
    FROM lowered_texts WHERE doc_id IS NOT NULL
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
