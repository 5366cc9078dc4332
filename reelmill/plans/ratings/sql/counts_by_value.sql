-- uses: scaled_ratings
PIVOT (SELECT movie_id, 'rating_' || replace(CAST(rating AS VARCHAR), '.', '_') AS name FROM scaled_ratings)
ON name IN ('rating_0_5', 'rating_1_0', 'rating_1_5', 'rating_2_0', 'rating_2_5',
            'rating_3_0', 'rating_3_5', 'rating_4_0', 'rating_4_5', 'rating_5_0')
USING count(*)
GROUP BY movie_id
