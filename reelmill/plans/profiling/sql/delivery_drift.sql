-- uses: clean_catalog, catalog_entries, good_feed_lines
WITH catalog_sides AS (
    SELECT true AS stored, * FROM clean_catalog
    UNION ALL BY NAME
    SELECT false AS stored, * FROM catalog_entries WHERE line_no IS NOT NULL AND NOT adult
), cells AS (
    SELECT 'catalog' AS source, stored,
           unnest(['budget', 'vote_count', 'release_date', 'revenue', 'runtime', 'popularity', 'vote_average',
                   'original_language']) AS column_name,
           unnest([budget, vote_count, release_date - DATE '1970-01-01']) AS whole,
           unnest([NULL, NULL, NULL, revenue, runtime, popularity, vote_average]) AS fraction,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, NULL, original_language]) AS text
    FROM catalog_sides
    UNION ALL
    SELECT 'ratings', stored, unnest(['movie_id', 'rating']), unnest([movie_id]),
           unnest([NULL, CASE WHEN NOT isnan(rating) THEN rating END]), NULL
    FROM (SELECT true AS stored, * FROM ratings UNION ALL SELECT false, * FROM good_feed_lines)
), counts AS (
    SELECT column_name, whole, fraction, text, whole IS NULL AND fraction IS NULL AND text IS NULL AS missing,
           count(*) FILTER (stored) AS a, count(*) FILTER (NOT stored) AS b
    FROM cells
    GROUP BY ALL
), gaps AS (
    SELECT column_name,
           a / nullif(sum(a) OVER whole_column, 0) - b / nullif(sum(b) OVER whole_column, 0) AS gap,
           sum(a) OVER so_far / nullif(sum(a) OVER whole_column, 0)
               - sum(b) OVER so_far / nullif(sum(b) OVER whole_column, 0) AS running_gap
    FROM counts
    WHERE NOT missing
    WINDOW whole_column AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY whole, fraction)
), distances AS (
    SELECT column_name, CASE WHEN column_name IN ('original_language', 'movie_id') THEN sum(abs(gap)) / 2
                             ELSE max(abs(running_gap)) END AS distance
    FROM gaps
    GROUP BY column_name
), names AS (
    SELECT 'catalog' AS source, unnest(['budget', 'vote_count', 'release_date', 'revenue', 'runtime', 'popularity',
                                        'vote_average', 'original_language']) AS column_name
    UNION ALL
    SELECT 'ratings', unnest(['movie_id', 'rating'])
)
SELECT source, column_name,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS n_stored, CAST(coalesce(sum(b), 0) AS BIGINT) AS n_delivered,
       CAST(coalesce(sum(a) FILTER (missing), 0) AS BIGINT) AS nulls_stored,
       CAST(coalesce(sum(b) FILTER (missing), 0) AS BIGINT) AS nulls_delivered, any_value(distance) AS distance
FROM names LEFT JOIN counts USING (column_name) LEFT JOIN distances USING (column_name)
GROUP BY ALL
