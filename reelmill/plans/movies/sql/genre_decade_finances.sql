-- uses: distinct_movies
WITH films AS (
    SELECT imdb_id, budget, revenue, CAST(year(release_date) // 10 * 10 AS VARCHAR) AS decade,
           CASE WHEN json_valid(genres) AND regexp_matches(genres, '^\s*\[') THEN genres ELSE '[]' END AS items
    FROM distinct_movies
    WHERE budget > 0 AND revenue > 0 AND release_date IS NOT NULL
), names AS (
    SELECT DISTINCT imdb_id, item.value ->> '$.name' AS name
    FROM films, json_each(items) AS item
    WHERE json_type(item.value, '$.name') = 'VARCHAR' AND name <> ''
), labelled AS (
    SELECT films.*, coalesce(name, '(none)') AS genre FROM films LEFT JOIN names USING (imdb_id)
    UNION SELECT *, '(all)' FROM films
)
SELECT genre, coalesce(decade, '(all)') AS decade, count(*) AS n_films, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue, median(revenue / budget) AS median_return
FROM labelled
GROUP BY genre, ROLLUP (decade)
