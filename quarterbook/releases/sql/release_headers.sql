-- What the header block of each sheet says.
WITH cells AS (
    SELECT release_id,
        max(cells[1]) FILTER (row_idx = 0) AS title,
        [max(cells[3]) FILTER (row_idx = 2), max(cells[5]) FILTER (row_idx = 2)] AS labels,
        any_value(cells) FILTER (row_idx = 3) AS header_row,
        arg_min(cells[1], row_idx) FILTER (row_idx >= 5 AND cells[1] <> '') AS first_group
    FROM release_sheets
    GROUP BY release_id
), stripped AS (
    SELECT release_id, list_transform(
        [title, first_group] || labels || [header_row[3], header_row[4], header_row[5],
            header_row[6]],
        lambda text: nullif(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    ) AS texts
    FROM cells
), forms AS (
    SELECT DISTINCT quarter(day)::INT AS quarter, lower(unnest([
        strftime(day, '%B #'), strftime(day, '%b #'), 'Q' || quarter(day) || ' #',
        '# Q' || quarter(day)
    ])) AS form
    FROM (SELECT make_date(2000, range, 1) AS day FROM range(1, 13))
), periods AS (
    SELECT release_id, position, regexp_extract(texts[position], '[0-9]{4}')::INT AS year, quarter
    FROM stripped, (VALUES (3), (4)) AS labels(position), forms
    WHERE regexp_full_match(lower(texts[position]), replace(form, '#', '[0-9]{4}'))
)
SELECT s.release_id, texts[1] AS title, n.year AS new_year, n.quarter AS new_quarter,
    p.year AS previous_year, p.quarter AS previous_quarter, texts[5:8] AS headers,
    texts[2] AS first_group
FROM stripped s
LEFT JOIN periods n ON n.release_id = s.release_id AND n.position = 3
LEFT JOIN periods p ON p.release_id = s.release_id AND p.position = 4
