-- uses: clean_catalog
WITH RECURSIVE keys AS (
    SELECT row_no, unnest(['row ' || row_no, 'id ' || id, CASE WHEN regexp_full_match(imdb_id, 'tt\d{7}') THEN imdb_id END]) AS key
    FROM clean_catalog
), edges AS (
    SELECT DISTINCT a.row_no AS a, b.row_no AS b FROM keys AS a JOIN keys AS b USING (key)
), reach (a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT reach.a, edges.b FROM reach JOIN edges ON edges.a = reach.b
), films AS (
    SELECT a AS row_no, min(b) AS film FROM reach GROUP BY a
), plain AS (
    SELECT film, min_by(COLUMNS(* EXCLUDE (film)), row_no)
    FROM clean_catalog JOIN films USING (row_no)
    GROUP BY film
), special AS (
    SELECT film,
           first(budget ORDER BY (budget <> 0) IS NOT TRUE, row_no) AS budget,
           first(revenue ORDER BY (revenue <> 0) IS NOT TRUE, row_no) AS revenue,
           first(runtime ORDER BY (runtime <> 0) IS NOT TRUE, row_no) AS runtime,
           first(imdb_id ORDER BY regexp_full_match(imdb_id, 'tt\d{7}') IS NOT TRUE, row_no) AS imdb_id,
           list(row_no ORDER BY row_no) AS row_nos, list_sort(list_distinct(list(id))) AS ids
    FROM clean_catalog JOIN films USING (row_no)
    GROUP BY film
)
SELECT p.* EXCLUDE (film) REPLACE (s.budget AS budget, s.revenue AS revenue, s.runtime AS runtime, s.imdb_id AS imdb_id),
       row_nos, ids
FROM plain AS p JOIN special AS s ON p.film = s.film
