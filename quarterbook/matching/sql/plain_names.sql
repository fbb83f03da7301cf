-- Each ledger and register name with its plain form. DuckDB measures edit distance in bytes, so
-- `coded` spells that form with one byte for each distinct code point of its series.
WITH names AS (
    SELECT series_id, name, trim(regexp_replace(
        replace(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '&',
            'and'),
        '[\s\v\x85\pZ]+', ' ', 'g'
    ), ' ') AS plain
    FROM (
        SELECT series_id, name FROM organisations WHERE name IS NOT NULL
        UNION SELECT series_id, organisation_name FROM staff_ledger
    )
), alphabets AS (
    SELECT series_id, string_agg(DISTINCT letter, '') AS letters
    FROM names, unnest(string_split(plain, '')) AS spelt(letter)
    GROUP BY series_id
)
SELECT series_id, name, plain, if(
    length(letters) < 128,
    translate(plain, letters, (SELECT string_agg(chr(range::INT), '') FROM range(1, 128))),
    error('A series has too many different letters for one byte each')
) AS coded
FROM names JOIN alphabets USING (series_id)
