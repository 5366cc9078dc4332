-- uses: catalog_films
WITH texts AS (
    UNPIVOT (SELECT id, genres, production_companies, production_countries, spoken_languages,
                    belongs_to_collection FROM catalog_films)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME list_name VALUE text
), arrays AS (
    SELECT id AS film_id, list_name,
           CASE WHEN NOT json_valid(text) THEN '[]'
                WHEN list_name = 'belongs_to_collection' THEN '[' || text || ']'
                WHEN regexp_matches(text, '^\s*\[') THEN text ELSE '[]' END AS items
    FROM texts
)
SELECT film_id AS id, list_name, item.value ->> '$.name' AS name, CAST(item.key AS INTEGER) + 1 AS position,
       coalesce(item.value ->> '$.id', item.value ->> '$.code') AS item_key
FROM arrays, json_each(items) AS item
WHERE json_type(item.value, '$.name') = 'VARCHAR' AND name <> ''
QUALIFY row_number() OVER (PARTITION BY film_id, list_name, name ORDER BY position) = 1
