-- The register entries whose trigram sets overlap by at least 0.7, from all pairs.
-- uses: plain_names
WITH sets AS (
    SELECT series_id, id,
        list_distinct(list_transform(range(1, length(plain) - 1), lambda i: substr(plain, i, 3)))
            AS grams
    FROM organisations JOIN plain_names USING (series_id, name)
    WHERE length(plain) >= 3
)
SELECT series_id, a.id AS first_id, b.id AS second_id,
    len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM sets a JOIN sets b USING (series_id)
WHERE a.id < b.id AND similarity >= 0.7
