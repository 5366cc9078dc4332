SELECT user_id IS NULL AS no_user, movie_id IS NULL AS no_movie,
       (rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) IS NOT TRUE AS bad_rating,
       (rated_epoch BETWEEN 1 AND 4102444799) IS NOT TRUE AS bad_time,
       count(*) AS n_rows, count(*) - count(DISTINCT (user_id, movie_id, rating, rated_epoch)) AS n_repeats
FROM ratings
GROUP BY ALL
