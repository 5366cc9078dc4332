-- uses: title_candidates, clean_wiki_records, clean_catalog
WITH matches AS (
    SELECT row_no, record_no FROM title_candidates
    QUALIFY count(*) OVER (PARTITION BY record_no ORDER BY edits, year_gap) = 1
        AND (edits = 0 OR regexp_extract_all(regexp_replace(title_wiki, '\([^)]*\)', '', 'g'), '\d+|\b[IVX]+\b')
                        = regexp_extract_all(regexp_replace(title_kaggle, '\([^)]*\)', '', 'g'), '\d+|\b[IVX]+\b'))
)
SELECT row_no, record_no, c.imdb_id, id AS kaggle_id, c.title, original_title,
       tagline, belongs_to_collection, url AS wikipedia_url, imdb_link,
       CASE WHEN c.runtime = 0 THEN running_time ELSE c.runtime END AS runtime,
       CASE WHEN c.budget = 0 THEN w.budget ELSE c.budget END AS budget,
       CASE WHEN c.revenue = 0 THEN box_office ELSE c.revenue END AS revenue,
       c.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
       spoken_languages, country, c.production_companies, production_countries, distributor, producers,
       director, starring, cinematography, editors, writers, composers, based_on, w.imdb_id AS wiki_imdb_id
FROM matches JOIN clean_wiki_records AS w USING (record_no) JOIN clean_catalog AS c USING (row_no)
WHERE c.release_date = w.release_date
   OR (c.runtime > 0 AND running_time > 0 AND abs(c.runtime - running_time) <= 1)
   OR (c.budget > 0 AND abs(c.budget - w.budget) <= 5e-2 * c.budget)
   OR (c.revenue > 0 AND abs(c.revenue - box_office) <= 5e-2 * c.revenue)
QUALIFY count(*) OVER (PARTITION BY row_no) = 1
