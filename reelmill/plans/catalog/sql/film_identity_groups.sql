-- uses: clean_catalog
WITH RECURSIVE together AS (
    SELECT ['catalog:' || id, CASE WHEN regexp_full_match(imdb_id, 'tt\d{7}') THEN 'title:' || imdb_id END] AS nodes
    FROM clean_catalog
    UNION
    SELECT ['catalog:' || catalog_id, 'movie:' || movie_id,
            CASE WHEN imdb_no BETWEEN 0 AND 9999999 THEN printf('title:tt%07d', imdb_no) END]
    FROM film_links
), edges AS (
    SELECT DISTINCT a, b FROM together, unnest(nodes) AS x (a), unnest(nodes) AS y (b)
    WHERE a IS NOT NULL AND b IS NOT NULL
), reach (a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT reach.a, edges.b FROM reach JOIN edges ON edges.a = reach.b
)
SELECT split_part(a, ':', 1) AS id_kind, split_part(a, ':', 2) AS id_value, min(b) AS group_key,
       count(*) AS group_size, count(*) FILTER (b LIKE 'catalog:%') AS n_catalog_ids
FROM reach
GROUP BY a
