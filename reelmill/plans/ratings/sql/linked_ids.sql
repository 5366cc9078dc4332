SELECT movie_id, min(catalog_id) AS linked_id, count(DISTINCT catalog_id) AS n_links
FROM film_links
WHERE movie_id IS NOT NULL
GROUP BY movie_id
