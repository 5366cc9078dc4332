-- uses: select_film_records, merged_cells, text_patterns
WITH texts AS (
    SELECT field, regexp_replace(regexp_replace(regexp_replace(raw_text, '\n$', ''), '[\s\v\x85\p{Z}]', ' ', 'g'),
                                 ' ([mb]illion)', chr(1) || '\1', 'gi') AS marked
    FROM merged_cells SEMI JOIN select_film_records USING (record_no)
)
SELECT field, pattern, count(marked) AS n_texts,
       count(*) FILTER (regexp_matches(marked, expression, 'i')) AS n_matched
FROM text_patterns LEFT JOIN texts USING (field)
GROUP BY field, pattern
