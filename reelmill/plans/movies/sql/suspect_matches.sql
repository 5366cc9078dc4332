-- uses: match_sources
SELECT row_no, record_no, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle,
       CAST(release_date_wiki - release_date_kaggle AS INTEGER) AS days_apart
FROM match_sources
WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'
