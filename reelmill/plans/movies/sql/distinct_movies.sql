-- uses: numbered_movies
SELECT * FROM numbered_movies QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id)
