-- The records with a director and a title link, series included.
-- uses: wiki_cells
SELECT record_no,
       max(items[1]) FILTER (field = 'imdb_link' AND kind = 'string') AS imdb_link,
       nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id,
       NOT bool_or(field = 'No. of episodes') AS is_film
FROM wiki_cells
GROUP BY record_no
HAVING bool_or(field IN ('Director', 'Directed by')) AND bool_or(field = 'imdb_link')
