WITH cells AS (
    SELECT movie_id, CASE WHEN rating = 0 THEN 0 ELSE rating END AS value, count(user_id) AS n
    FROM ratings
    WHERE movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
), grid AS (
    SELECT movie_id, unnest((SELECT list(DISTINCT value) FROM cells)) AS value
    FROM (SELECT DISTINCT movie_id FROM cells)
)
SELECT movie_id, 'rating_' || replace(CAST(value AS VARCHAR), '.', '_') AS column_name,
       CAST(dense_rank() OVER (ORDER BY value) AS INTEGER) AS column_no, n
FROM grid LEFT JOIN cells USING (movie_id, value)
