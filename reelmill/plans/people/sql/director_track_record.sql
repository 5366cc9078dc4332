-- uses: distinct_movies, film_people_credits, scaled_ratings
SELECT person, imdb_id, CAST(row_number() OVER career AS INTEGER) AS film_no, release_date,
       CAST(release_date - lag(release_date) OVER career AS INTEGER) AS days_since_previous, revenue,
       avg(revenue) FILTER (revenue > 0) OVER earlier AS earlier_mean_revenue,
       (SELECT avg(rating) FROM scaled_ratings WHERE movie_id = kaggle_id) AS mean_rating
FROM distinct_movies JOIN film_people_credits USING (imdb_id)
WHERE role = 'director' AND release_date IS NOT NULL
WINDOW career AS (PARTITION BY person ORDER BY release_date, imdb_id),
       earlier AS (PARTITION BY person ORDER BY release_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
