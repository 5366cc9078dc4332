-- uses: catalog_films
WITH titles AS (
    SELECT id, CASE WHEN regexp_full_match(imdb_id, 'tt\d{7}') THEN imdb_id END AS catalog_imdb_id FROM catalog_films
), pairs AS (
    SELECT catalog_id, CASE WHEN imdb_no BETWEEN 0 AND 9999999 THEN printf('tt%07d', imdb_no) END AS linked_imdb_id,
           count(*) AS n_rows
    FROM film_links
    WHERE catalog_id IS NOT NULL
    GROUP BY ALL
), owners AS (
    SELECT catalog_imdb_id AS linked_imdb_id, min(id) AS owner_id FROM titles GROUP BY ALL
)
SELECT catalog_id, linked_imdb_id, catalog_imdb_id, owner_id, n_rows,
       CASE WHEN id IS NULL THEN 'not_in_catalog' WHEN linked_imdb_id = catalog_imdb_id THEN 'agrees'
            WHEN (linked_imdb_id = catalog_imdb_id) IS NULL THEN 'incomplete'
            WHEN owner_id IS NULL THEN 'unknown_title' ELSE 'other_film' END AS status
FROM pairs LEFT JOIN titles ON id = catalog_id LEFT JOIN owners USING (linked_imdb_id)
