-- Every record's cells once synonyms are merged, with lists joined into one text.
-- uses: wiki_cells, field_aliases
SELECT c.record_no, coalesce(a.field, c.field) AS field, c.field AS source_key, c.cell, c.kind, c.items,
       CASE WHEN len(c.items) = 0 THEN '' ELSE list_aggregate(c.items, 'string_agg', ' ') END AS raw_text
FROM wiki_cells AS c LEFT JOIN field_aliases AS a ON a.source_key = c.field
QUALIFY row_number() OVER (PARTITION BY c.record_no, coalesce(a.field, c.field) ORDER BY a.priority) = 1
