-- uses: linked_pages, select_film_records, wiki_cells
SELECT p.imdb_id, c.field, kept.copies AS n_pages, count(*) AS n_filled, count(DISTINCT c.cell) AS n_values,
       min(p.record_no) > kept.record_no AS lost
FROM linked_pages AS p
JOIN select_film_records AS kept ON kept.imdb_id = p.imdb_id
JOIN wiki_cells AS c ON c.record_no = p.record_no AND c.kind <> 'null'
WHERE p.is_film
GROUP BY p.imdb_id, c.field, kept.copies, kept.record_no
HAVING n_values > 1 OR n_filled < n_pages
