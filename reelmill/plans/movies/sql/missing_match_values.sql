-- uses: match_sources
SELECT row_no, 'blank_title' AS problem, record_no, imdb_id, title_wiki, release_date_kaggle
FROM match_sources WHERE coalesce(title_kaggle, '') = ''
UNION ALL
SELECT row_no, 'no_wiki_date', record_no, imdb_id, title_wiki, release_date_kaggle
FROM match_sources WHERE release_date_wiki IS NULL
