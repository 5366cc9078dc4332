-- uses: catalog_films, current_ratings
SELECT id, title, vote_average, count(rating) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS std_rating
FROM catalog_films LEFT JOIN current_ratings ON movie_id = id
GROUP BY id, title, vote_average
