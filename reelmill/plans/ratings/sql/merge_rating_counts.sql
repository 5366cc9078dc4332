-- uses: good_feed_lines
SELECT movie_id,
       count(*) FILTER (rating = 0.5) AS rating_0_5, count(*) FILTER (rating = 1) AS rating_1_0,
       count(*) FILTER (rating = 1.5) AS rating_1_5, count(*) FILTER (rating = 2) AS rating_2_0,
       count(*) FILTER (rating = 2.5) AS rating_2_5, count(*) FILTER (rating = 3) AS rating_3_0,
       count(*) FILTER (rating = 3.5) AS rating_3_5, count(*) FILTER (rating = 4) AS rating_4_0,
       count(*) FILTER (rating = 4.5) AS rating_4_5, count(*) FILTER (rating = 5) AS rating_5_0,
       count(*) FILTER (delivered) AS n_added
FROM (SELECT *, false AS delivered FROM ratings UNION ALL SELECT *, true FROM good_feed_lines)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
GROUP BY movie_id
