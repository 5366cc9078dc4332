WITH keyed AS (
    SELECT 'id' AS key_column, id AS key_value, * FROM film_catalog WHERE id <> ''
    UNION ALL
    SELECT 'imdb_id', imdb_id, * FROM film_catalog WHERE imdb_id <> ''
), versions AS (
    SELECT key_column, key_value, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM keyed)
    GROUP BY ALL
), differences AS (
    SELECT key_column, key_value, list(name ORDER BY name) AS names
    FROM (
        SELECT key_column, key_value, name
        FROM keyed UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (key_column, key_value, row_no))))
        GROUP BY ALL
        HAVING count(DISTINCT [text]) > 1
    )
    GROUP BY ALL
)
SELECT key_column, key_value, count(*) AS n_rows, n_versions, min(row_no) AS first_row_no,
       coalesce(names, []) AS differing_columns
FROM keyed JOIN versions USING (key_column, key_value) LEFT JOIN differences USING (key_column, key_value)
GROUP BY ALL
HAVING count(*) > 1
