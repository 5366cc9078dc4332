-- uses: select_film_records, wiki_cells
SELECT coalesce(c.kind, 'missing') AS kind, coalesce(c.items, []) AS items, count(*) AS n
FROM select_film_records
LEFT JOIN (FROM wiki_cells WHERE field = 'Language' AND kind IN ('string', 'list')) AS c USING (record_no)
GROUP BY ALL
