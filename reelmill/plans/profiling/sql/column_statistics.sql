-- Per raw column: its place and type, and its rows, values, NaNs, empty texts and distinct values.
WITH counts AS (
    SELECT 'film_catalog' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), 0, count(nullif(CAST(COLUMNS(*) AS VARCHAR) = '', false)),
                count(DISTINCT COLUMNS(*))] FROM film_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'ratings', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(isnan(COLUMNS(*)), false)), 0,
                count(DISTINCT COLUMNS(*))] FROM ratings) ON COLUMNS(*))
    UNION ALL
    SELECT 'film_links', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), 0, 0, count(DISTINCT COLUMNS(*))] FROM film_links) ON COLUMNS(*))
)
SELECT c.table_name, name AS column_name, CAST(ordinal_position AS INTEGER) AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       value[1] AS n_rows, value[2] AS n_values, value[3] AS n_nan, value[4] AS n_empty, value[5] AS n_distinct
FROM counts AS c JOIN information_schema.columns AS s ON s.table_name = c.table_name AND s.column_name = c.name
