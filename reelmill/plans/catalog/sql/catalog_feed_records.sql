-- The delivered catalog records, split into their fields.
WITH split AS (
    SELECT line_no, exported_at, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda part: CASE WHEN starts_with(part, '"')
                          THEN replace(substr(part, 2, length(part) - 2), '""', '"') ELSE part END) AS parts
    FROM catalog_feed
    WHERE csv_text <> ''
), fields AS (
    SELECT *, list_transform(
        parts, lambda part: CASE WHEN part NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN part END) AS f
    FROM split
    WHERE parts[1] <> 'adult'
)
SELECT line_no, exported_at, f[1] AS adult, f[2] AS belongs_to_collection, f[3] AS budget, f[4] AS genres,
       f[5] AS id, f[6] AS imdb_id, f[7] AS original_language, f[8] AS original_title, f[9] AS overview,
       f[10] AS popularity, f[11] AS production_companies, f[12] AS production_countries, f[13] AS release_date,
       f[14] AS revenue, f[15] AS runtime, f[16] AS spoken_languages, f[17] AS tagline, f[18] AS title,
       f[19] AS video, f[20] AS vote_average, f[21] AS vote_count, len(f) <> 21 AS malformed
FROM fields
