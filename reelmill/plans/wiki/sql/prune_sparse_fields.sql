-- uses: select_film_records, merged_cells, fold_alt_titles
WITH fields AS (
    SELECT record_no, field, kind <> 'null' AS filled
    FROM merged_cells AS c ANTI JOIN fold_alt_titles AS t ON t.record_no = c.record_no AND t.title_kind = c.field
    WHERE field <> 'imdb_id'
    UNION SELECT record_no, 'alt_titles', true FROM fold_alt_titles
    UNION SELECT record_no, 'imdb_id', imdb_id IS NOT NULL FROM select_film_records
), counted AS (
    SELECT field, count(*) FILTER (filled) AS n_filled, (SELECT count(*) FROM select_film_records) AS n_records
    FROM fields SEMI JOIN select_film_records USING (record_no)
    GROUP BY field
)
SELECT field, n_records, n_records - n_filled AS n_null, 10 * n_null < 9 * n_records AS kept FROM counted
