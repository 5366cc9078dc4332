-- Money texts before and after a range is reduced to its upper bound.
-- uses: merged_cells
SELECT record_no, field, raw_text, regexp_replace(raw_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS upper_bound
FROM merged_cells
WHERE field IN ('Budget', 'Box office') AND raw_text IS NOT NULL
