-- uses: lowered_texts
-- The words of each document that lie in a window of up to ten words of a benchmark item.
WITH windows AS (
    SELECT item_id, least(len(plain_words), 10) AS width,
        array_to_string(plain_words[n : n + 9], ' ') AS words
    FROM (SELECT *, unnest(range(1, greatest(len(plain_words) - 8, 2))) AS n FROM lowered_texts
        WHERE item_id IS NOT NULL AND len(plain_words) > 0)
), runs AS (
    SELECT doc_id, start, array_to_string(ahead[: width], ' ') AS words
    FROM (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM (
            SELECT doc_id, unnest(range(len(plain_words))) AS start, unnest(plain_words) AS word
            FROM lowered_texts WHERE doc_id IS NOT NULL
        )
    )
    JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM runs JOIN windows USING (words)
)
SELECT doc_id, any_value(len(plain_words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM lowered_texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
