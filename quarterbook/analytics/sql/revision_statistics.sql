-- The revisions of each series and year.
-- uses: headcount_pairs
SELECT series_id, year, count(*) AS pairs, count(*) FILTER (revision > 0) AS raised,
    count(*) FILTER (revision < 0) AS lowered, avg(revision) AS mean_revision,
    avg(abs(revision)) AS mean_absolute_revision, max(abs(revision)) AS max_absolute_revision,
    sum(abs(revision)) / nullif(sum(abs(first_published)), 0) AS relative_revision
FROM headcount_pairs
GROUP BY ALL
