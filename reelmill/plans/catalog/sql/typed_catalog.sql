-- Any catalog texts that carry a number, typed, with the names of the columns that fail to convert.
-- uses: catalog_texts
WITH converted AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(budget, ' *[+-]?\d+ *') THEN TRY_CAST(budget AS BIGINT) END AS budget,
        CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN TRY_CAST(id AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(vote_count, ' *[+-]?\d+ *') THEN TRY_CAST(vote_count AS BIGINT) END AS vote_count,
        CASE WHEN regexp_full_match(popularity, '[-+ .\deE]+') THEN TRY_CAST(popularity AS DOUBLE) END AS popularity,
        CASE WHEN regexp_full_match(revenue, '[-+ .\deE]+') THEN TRY_CAST(revenue AS DOUBLE) END AS revenue,
        CASE WHEN regexp_full_match(runtime, '[-+ .\deE]+') THEN TRY_CAST(runtime AS DOUBLE) END AS runtime,
        CASE WHEN regexp_full_match(vote_average, '[-+ .\deE]+') THEN TRY_CAST(vote_average AS DOUBLE) END
            AS vote_average,
        CASE WHEN regexp_full_match(release_date, ' *\d{4}-\d\d-\d\d *') AND trim(release_date) >= '0001'
             THEN TRY_CAST(release_date AS DATE) END AS release_date,
        coalesce(video = 'True', false) AS video
    ), t AS raw
    FROM catalog_texts AS t
)
SELECT * EXCLUDE (raw), list_filter([
    CASE WHEN budget IS NULL THEN 'budget' END,
    CASE WHEN id IS NULL AND raw.id IS NOT NULL THEN 'id' END,
    CASE WHEN isfinite(popularity) IS NOT TRUE AND raw.popularity IS NOT NULL THEN 'popularity' END,
    CASE WHEN release_date IS NULL AND raw.release_date IS NOT NULL THEN 'release_date' END,
    CASE WHEN isfinite(revenue) IS NOT TRUE AND raw.revenue IS NOT NULL THEN 'revenue' END,
    CASE WHEN isfinite(runtime) IS NOT TRUE AND raw.runtime IS NOT NULL THEN 'runtime' END,
    CASE WHEN isfinite(vote_average) IS NOT TRUE AND raw.vote_average IS NOT NULL THEN 'vote_average' END,
    CASE WHEN vote_count IS NULL AND raw.vote_count IS NOT NULL THEN 'vote_count' END
], lambda name: name IS NOT NULL) AS bad_columns
FROM converted
