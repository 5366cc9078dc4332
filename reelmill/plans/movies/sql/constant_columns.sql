-- uses: numbered_movies
WITH counts AS (
    SELECT [count(DISTINCT [COLUMNS(* EXCLUDE (row_no, record_no))]), count(COLUMNS(* EXCLUDE (row_no, record_no)))]
    FROM numbered_movies
)
SELECT column_name, n[1] = 1 AS is_constant, n[1] = 1 AND n[2] = 0 AS all_null
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)
