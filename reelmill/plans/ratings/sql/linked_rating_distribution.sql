-- uses: catalog_films, linked_ids, counts_by_value
SELECT id, title, count(movie_id) AS n_movie_ids, CAST(coalesce(sum(COLUMNS('^rating_\d_\d$')), 0) AS BIGINT)
FROM catalog_films LEFT JOIN linked_ids ON linked_id = id LEFT JOIN counts_by_value USING (movie_id)
GROUP BY id, title
