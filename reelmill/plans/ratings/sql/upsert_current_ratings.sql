-- uses: current_ratings, good_feed_lines
WITH final AS (
    SELECT * FROM (FROM current_ratings UNION ALL FROM good_feed_lines)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
      AND rated_epoch BETWEEN 1 AND 4102444799
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) = 1
)
SELECT final.*,
       CASE WHEN before.rating IS NULL THEN 'inserted'
            WHEN (before.rating, before.rated_epoch) = (final.rating, final.rated_epoch) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM final LEFT JOIN current_ratings AS before USING (user_id, movie_id)
