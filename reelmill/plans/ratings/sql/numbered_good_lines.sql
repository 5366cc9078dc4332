WITH fields AS (
    SELECT line_no, list_transform(string_split(csv_text, ','), lambda part:
        CASE WHEN trim(part, ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN trim(part, ' ') END) AS f
    FROM rating_feed
)
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_epoch
FROM fields
WHERE len(f) = 4
  AND (f[3] IS NULL OR (regexp_full_match(f[3], '[-+.\deE]+') AND isfinite(TRY_CAST(f[3] AS DOUBLE))))
  AND list_bool_and(list_transform([f[1], f[2], f[4]], lambda part:
      part IS NULL OR (regexp_full_match(part, '[+-]?\d+') AND TRY_CAST(part AS BIGINT) IS NOT NULL)))
