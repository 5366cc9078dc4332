-- uses: clean_wiki_records, clean_catalog, numbered_movies
WITH ids AS (
    SELECT imdb_id FROM clean_wiki_records UNION SELECT imdb_id FROM clean_catalog
), counted AS (
    SELECT ids.imdb_id, w.record_no, count(c.row_no) AS catalog_rows,
           count(raw.row_no) - count(c.row_no) AS rejected_rows, count(m.row_no) AS movie_rows
    FROM ids
    LEFT JOIN clean_wiki_records AS w ON w.imdb_id = ids.imdb_id
    LEFT JOIN film_catalog AS raw ON raw.imdb_id = ids.imdb_id
    LEFT JOIN clean_catalog AS c ON c.row_no = raw.row_no
    LEFT JOIN numbered_movies AS m ON m.row_no = raw.row_no
    WHERE ids.imdb_id IS NOT NULL
    GROUP BY ALL
)
SELECT imdb_id,
       CASE WHEN movie_rows > 0 THEN 'merged'
            WHEN record_no IS NOT NULL AND catalog_rows > 0 THEN 'bad_match'
            WHEN record_no IS NULL THEN 'catalog_only'
            WHEN rejected_rows > 0 THEN 'catalog_rejected' ELSE 'wiki_only' END AS status,
       record_no, catalog_rows, rejected_rows, movie_rows
FROM counted
