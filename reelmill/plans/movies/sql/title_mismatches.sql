-- uses: match_sources
SELECT row_no, record_no, imdb_id, title_wiki, title_kaggle,
       CASE WHEN title_wiki IS NULL OR title_kaggle IS NULL THEN 'missing'
            WHEN trim(lower(title_wiki), ' ') = trim(lower(title_kaggle), ' ') THEN 'case_or_space'
            ELSE 'different' END AS kind
FROM match_sources
WHERE (title_wiki = title_kaggle) IS NOT TRUE
