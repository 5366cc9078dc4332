-- uses: clean_wiki_records, clean_catalog
SELECT row_no, record_no, imdb_id, id, w.title AS title_wiki, c.title AS title_kaggle, running_time, runtime,
       w.budget AS budget_wiki, c.budget AS budget_kaggle, box_office, revenue,
       w.release_date AS release_date_wiki, c.release_date AS release_date_kaggle, language, original_language,
       w.production_companies AS production_companies_wiki, c.production_companies AS production_companies_kaggle
FROM clean_wiki_records AS w JOIN clean_catalog AS c USING (imdb_id)
