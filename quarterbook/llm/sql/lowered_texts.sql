-- The texts of the documents and of the benchmark's items, with A-Z in lower case, as words.
SELECT doc_id, item_id,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS spaced_words,
    regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS plain_words
FROM (
    SELECT *, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS lowered
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
)
