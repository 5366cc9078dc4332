SELECT coalesce(strftime(rated_at, '%Y-%m'), 'unknown') AS month, count(*) AS n_rows,
       count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM (
    SELECT movie_id,
           CASE WHEN rated_epoch BETWEEN 1 AND 4102444799 THEN make_timestamp(rated_epoch * 1000000) END AS rated_at
    FROM ratings
)
GROUP BY ALL
