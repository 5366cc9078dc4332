-- uses: valid_ratings
WITH gaps AS (
    SELECT *, rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS gap FROM valid_ratings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS session FROM gaps
)
SELECT user_id, min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, session
