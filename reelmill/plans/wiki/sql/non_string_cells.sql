-- uses: select_film_records, merged_cells
SELECT record_no, field, kind, CAST(len(items) AS INTEGER) AS n_items, raw_text AS joined_text
FROM merged_cells SEMI JOIN select_film_records USING (record_no)
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind NOT IN ('string', 'null')
