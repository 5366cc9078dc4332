-- The true figures that the audience sketches estimate.
-- uses: valid_ratings, genre_rows
WITH labelled AS (
    SELECT coalesce(genre, '(none)') AS genre, day, user_id FROM valid_ratings LEFT JOIN genre_rows USING (movie_id)
    UNION ALL
    SELECT '(all)', day, user_id FROM valid_ratings
)
SELECT genre, coalesce(CAST(year(day) AS VARCHAR), '(all)') AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users
FROM labelled
GROUP BY genre, ROLLUP (year(day))
