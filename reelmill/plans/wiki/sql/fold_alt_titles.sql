-- uses: wiki_cells
WITH marked AS (
    SELECT *, field IN (
        'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
        'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'McCune-Reischauer', 'Original title',
        'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
    ) AS moves
    FROM wiki_cells
)
SELECT record_no, field AS title_kind, items AS titles,
       CAST(count(*) FILTER (NOT moves) OVER (PARTITION BY record_no) AS INTEGER) AS other_keys
FROM marked
QUALIFY moves
