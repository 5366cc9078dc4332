-- uses: backfill_audit, match_sources, numbered_movies
WITH gaps AS (
    SELECT measure, abs(nullif(wiki_value, 0) - catalog_value) / abs(nullif(catalog_value, 0)) AS gap,
           CAST(0.05 AS DOUBLE) AS near
    FROM backfill_audit
    UNION ALL
    SELECT 'release_date', abs(release_date_wiki - release_date_kaggle), 31
    FROM match_sources SEMI JOIN numbered_movies USING (row_no)
)
SELECT measure, count(near) AS n_pairs, count(gap) AS n_compared, count(*) FILTER (gap < 1e-12) AS n_equal,
       count(*) FILTER (gap <= near) AS n_close
FROM unnest(['runtime', 'budget', 'revenue', 'release_date']) AS t (measure) LEFT JOIN gaps USING (measure)
GROUP BY measure
