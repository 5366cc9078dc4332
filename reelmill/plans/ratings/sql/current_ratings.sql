-- uses: valid_ratings
SELECT user_id, movie_id, rating, rated_epoch
FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) = 1
