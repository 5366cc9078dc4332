-- The movies of the clean catalog, which have a row_no, and of the catalog after its deliveries.
-- uses: clean_wiki_records, clean_catalog, upsert_catalog
SELECT row_no, record_no, video, imdb_id, id AS kaggle_id, c.title, original_title, tagline, belongs_to_collection,
       url AS wikipedia_url, imdb_link,
       CASE WHEN c.runtime = 0 THEN running_time ELSE c.runtime END AS runtime,
       CASE WHEN c.budget = 0 THEN w.budget ELSE c.budget END AS budget,
       CASE WHEN c.revenue = 0 THEN box_office ELSE c.revenue END AS revenue,
       c.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
       spoken_languages, country, c.production_companies, production_countries, distributor, producers,
       director, starring, cinematography, editors, writers, composers, based_on
FROM clean_wiki_records AS w
JOIN (FROM clean_catalog UNION ALL BY NAME FROM upsert_catalog) AS c USING (imdb_id)
WHERE (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
