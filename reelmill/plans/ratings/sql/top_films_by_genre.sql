-- uses: genre_rows, current_ratings
WITH scores AS (
    SELECT movie_id, count(*) AS n_users,
           (sum(rating) + 25 * (SELECT sum(rating) / count(*) FROM current_ratings)) / (count(*) + 25) AS score
    FROM current_ratings
    GROUP BY movie_id
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS INTEGER) AS place,
       movie_id AS id, n_users, score
FROM genre_rows JOIN scores USING (movie_id)
QUALIFY place <= 10
