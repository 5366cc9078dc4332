-- uses: select_film_records, merged_cells
WITH items AS (
    SELECT imdb_id, replace(lower(field), '(s)', 's') AS role, unnest(items) AS name,
           unnest(range(1, len(items) + 1)) AS place
    FROM merged_cells JOIN select_film_records USING (record_no)
    WHERE imdb_id IS NOT NULL AND field IN (
        'Director', 'Producer(s)', 'Writer(s)', 'Starring', 'Cinematography', 'Editor(s)', 'Composer(s)')
), tidied AS (
    SELECT *, regexp_replace(regexp_replace(name, '\[\d+\]', '', 'g'), '\([^)]*\)', '', 'g') AS bare,
           trim(regexp_replace(bare, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ') AS person
    FROM items
)
SELECT imdb_id, role, person, CAST(min(place) AS INTEGER) AS position
FROM tidied
GROUP BY imdb_id, role, person
HAVING max(person) <> ''
