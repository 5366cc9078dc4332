-- uses: numbered_movies
SELECT * EXCLUDE (row_no, record_no, video) FROM numbered_movies
