-- uses: valid_ratings, genre_rows
SELECT coalesce(genre, '(none)') AS genre,
       DATE '1970-01-01' + CAST(7 * (rated_epoch // 604800 - weeks_back) AS INTEGER) AS window_start,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM valid_ratings) LEFT JOIN genre_rows USING (movie_id)
GROUP BY ALL
