-- uses: valid_ratings
WITH months AS (
    SELECT movie_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n, sum(rating) AS points
    FROM (SELECT DISTINCT * FROM valid_ratings)
    GROUP BY ALL
)
SELECT movie_id, month, n, points / n AS mean_rating, CAST(sum(n) OVER so_far AS BIGINT) AS running_n,
       sum(points) OVER so_far / sum(n) OVER so_far AS running_mean,
       sum(points) OVER last_year / sum(n) OVER last_year AS trailing_mean
FROM months
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month),
       last_year AS (PARTITION BY movie_id ORDER BY month RANGE INTERVAL 11 MONTHS PRECEDING)
