-- uses: linked_pages, select_film_records, clean_catalog, match_sources, reconcile_sources
WITH stages (step, stage, n_rows) AS (
    SELECT 1, 'wiki_raw', count(*) FROM wiki_records
    UNION ALL SELECT 2, 'wiki_linked', count(*) FROM linked_pages
    UNION ALL SELECT 3, 'wiki_films', count(*) FROM linked_pages WHERE is_film
    UNION ALL SELECT 4, 'wiki_unique', count(*) FROM select_film_records
    UNION ALL SELECT 5, 'catalog_raw', count(*) FROM film_catalog
    UNION ALL SELECT 6, 'catalog_not_adult', count(*) FROM film_catalog WHERE adult = 'False'
    UNION ALL SELECT 7, 'catalog_typed', count(*) FROM clean_catalog
    UNION ALL SELECT 8, 'movies_matched', count(*) FROM match_sources
    UNION ALL SELECT 9, 'movies_reconciled', count(*) FROM reconcile_sources
)
SELECT stage, n_rows,
       lag(n_rows) OVER (PARTITION BY split_part(stage, '_', 1) ORDER BY step) - n_rows AS n_dropped
FROM stages
