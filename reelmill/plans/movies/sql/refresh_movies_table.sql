-- uses: movies_by_catalog, catalog_films
WITH movies AS (
    SELECT row_no IS NULL AS is_new, * EXCLUDE (row_no, record_no, video)
    FROM movies_by_catalog
    WHERE row_no IS NULL OR row_no IN (SELECT row_no FROM catalog_films)
), differences AS (
    SELECT kaggle_id, list(name ORDER BY name) AS names
    FROM (
        SELECT kaggle_id, name
        FROM (SELECT kaggle_id, CAST(to_json([COLUMNS(* EXCLUDE (kaggle_id, is_new))]) AS VARCHAR) FROM movies)
        UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE (kaggle_id))))
        GROUP BY ALL
        HAVING count(DISTINCT text) > 1
    )
    GROUP BY kaggle_id
)
SELECT kaggle_id,
       CASE WHEN names IS NOT NULL THEN 'updated'
            WHEN count(*) OVER (PARTITION BY kaggle_id) = 2 THEN 'unchanged'
            WHEN is_new THEN 'inserted' ELSE 'deleted' END AS change,
       coalesce(names, []) AS changed_columns, imdb_id, title, runtime, budget, revenue
FROM movies LEFT JOIN differences USING (kaggle_id)
QUALIFY row_number() OVER (PARTITION BY kaggle_id ORDER BY is_new DESC) = 1
