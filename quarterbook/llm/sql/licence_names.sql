-- uses: lowered_texts
-- Where the bare names of four licences stand in each document.
SELECT doc_id, any_value(len(plain_words)) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM lowered_texts
LEFT JOIN (
    SELECT doc_id, label, unnest(list_filter(
        range(len(plain_words)), lambda n: plain_words[n + 1 : n + len(phrase)] = phrase
    )) AS start
    FROM lowered_texts
    JOIN (
        VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
            (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
    ) AS names (phrase, label) ON list_contains(plain_words, phrase[1])
) USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
