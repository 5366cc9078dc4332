WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT 'adult' AS column_name, adult AS value FROM film_catalog WHERE adult <> ''
        UNION ALL SELECT 'video', video FROM film_catalog WHERE adult = 'False' AND video <> ''
        UNION ALL SELECT 'original_language', nullif(original_language, '') FROM film_catalog WHERE adult = 'False'
    )
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value NULLS LAST) AS place,
       value, n, n / sum(n) OVER (PARTITION BY column_name) AS share
FROM counts
