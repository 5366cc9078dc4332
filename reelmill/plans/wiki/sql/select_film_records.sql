-- uses: linked_pages
SELECT record_no, imdb_id, imdb_link, count(*) OVER (PARTITION BY imdb_id) AS copies
FROM linked_pages
WHERE is_film
QUALIFY record_no = min(record_no) OVER (PARTITION BY imdb_id)
