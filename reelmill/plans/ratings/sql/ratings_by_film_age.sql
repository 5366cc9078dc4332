-- uses: catalog_films, valid_ratings
SELECT CAST(year(release_date) // 10 * 10 AS INTEGER) AS decade,
       CAST(CASE WHEN day < release_date THEN -1 ELSE (day - release_date) // 365 END AS INTEGER) AS age_years,
       count(*) AS n_ratings, count(DISTINCT id) AS n_films, avg(rating) AS mean_rating
FROM valid_ratings JOIN catalog_films ON id = movie_id
WHERE release_date IS NOT NULL
GROUP BY ALL
