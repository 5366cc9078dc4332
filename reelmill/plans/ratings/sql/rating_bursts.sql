-- uses: valid_ratings
WITH visits AS (
    SELECT DISTINCT *, count(DISTINCT movie_id) OVER (PARTITION BY user_id) = 1 AS one_off FROM valid_ratings
), days AS (
    SELECT movie_id, day, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           count(DISTINCT user_id) FILTER (one_off) AS n_one_off
    FROM visits
    GROUP BY movie_id, day
)
SELECT movie_id, day, n_users, CAST(coalesce(sum(n_users) OVER recent, 0) AS BIGINT) AS n_before,
       mean_rating, n_one_off
FROM days
WINDOW recent AS (
    PARTITION BY movie_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY n_users >= 10 AND 28 * n_users >= 5 * n_before
