-- uses: match_sources, numbered_movies
WITH figures AS (
    SELECT row_no, unnest(['runtime', 'budget', 'revenue']) AS measure, p.imdb_id,
           unnest([p.runtime, budget_kaggle, p.revenue]) AS catalog_value,
           unnest([running_time, budget_wiki, box_office]) AS wiki_value,
           unnest([m.runtime, m.budget, m.revenue]) AS final_value
    FROM match_sources AS p JOIN numbered_movies AS m USING (row_no)
)
SELECT *,
       CASE WHEN catalog_value <> 0 THEN 'catalog' WHEN catalog_value IS NULL THEN 'catalog_null'
            WHEN wiki_value <> 0 THEN 'wiki' ELSE 'unknown' END AS origin,
       nullif(wiki_value, 0) / nullif(catalog_value, 0) AS ratio
FROM figures
