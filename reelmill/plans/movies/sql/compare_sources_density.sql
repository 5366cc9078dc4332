-- uses: match_sources
WITH figures AS (
    SELECT 'runtime' AS measure, running_time AS x, runtime AS y FROM match_sources
    UNION ALL SELECT 'budget', budget_wiki, budget_kaggle FROM match_sources
    UNION ALL SELECT 'revenue', box_office, revenue FROM match_sources
    UNION ALL SELECT 'revenue_under_billion', box_office, revenue FROM match_sources WHERE box_office < 1e9
    UNION ALL
    SELECT 'release_date', release_date_wiki - DATE '1970-01-01', release_date_kaggle - DATE '1970-01-01'
    FROM match_sources WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
), points AS (
    SELECT *, min(x) OVER m AS x_low, max(x) OVER m AS x_high, min(y) OVER m AS y_low, max(y) OVER m AS y_high
    FROM (SELECT measure, coalesce(x, 0) AS x, coalesce(y, 0) AS y FROM figures)
    WINDOW m AS (PARTITION BY measure)
)
SELECT measure,
       CAST(CASE WHEN x_low = x_high THEN 6 WHEN x = x_high THEN 10
                 ELSE floor(10 * (x - x_low) / (x_high - x_low)) + 1 END AS INTEGER) AS wiki_bin,
       CAST(CASE WHEN y_low = y_high THEN 6 WHEN y = y_high THEN 10
                 ELSE floor(10 * (y - y_low) / (y_high - y_low)) + 1 END AS INTEGER) AS catalog_bin,
       count(*) AS n
FROM points
GROUP BY ALL
