-- uses: merged_cells, field_aliases
SELECT record_no, field, source_key, items FROM merged_cells WHERE field IN (SELECT field FROM field_aliases)
