-- uses: valid_ratings
SELECT day, count(*) AS n_ratings, CAST(sum(copies - 1) AS BIGINT) AS n_repeats, avg(rating) AS mean_rating
FROM (SELECT *, count(*) AS copies FROM valid_ratings GROUP BY ALL)
GROUP BY day
