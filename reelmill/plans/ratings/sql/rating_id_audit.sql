-- uses: linked_ids, catalog_films
WITH movies AS (
    SELECT movie_id, n_ratings, linked_id, coalesce(n_links, 0) AS n_links,
           movie_id IN (SELECT id FROM catalog_films) AS direct_hit
    FROM (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
    LEFT JOIN linked_ids USING (movie_id)
)
SELECT *, CASE WHEN linked_id IS NULL THEN 'no_link'
               WHEN direct_hit AND linked_id <> movie_id THEN 'wrong_film'
               WHEN direct_hit THEN 'agrees'
               WHEN linked_id IN (SELECT id FROM catalog_films) THEN 'missed' ELSE 'not_in_catalog' END AS status
FROM movies
