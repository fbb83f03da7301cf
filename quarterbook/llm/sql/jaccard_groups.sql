-- uses: lowered_texts
-- The groups of documents whose sets of three-word shingles have a similarity of 0.9 or more.
WITH RECURSIVE runs AS (
    SELECT doc_id, n, total,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (
        SELECT doc_id, len(spaced_words) AS total, unnest(range(total)) AS n,
            unnest(spaced_words) AS word
        FROM lowered_texts WHERE doc_id IS NOT NULL
    )
    WINDOW text AS (PARTITION BY doc_id ORDER BY n)
), members AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM runs WHERE n = 0 OR n + 3 <= total
    GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY source, target, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    count(*) AS group_size
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id
