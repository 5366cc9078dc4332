-- uses: merged_cells
WITH found AS (
    SELECT record_no, raw_text,
           regexp_extract(regexp_replace(raw_text, '[\s\v\x85\p{Z}]', ' ', 'g'),
                          '(\d+) *ho?u?r?s? *(\d*)|(\d+) *m', ['h', 'extra', 'plain']) AS m
    FROM merged_cells
    WHERE field = 'Running time' AND raw_text IS NOT NULL
)
SELECT record_no, raw_text,
       coalesce(TRY_CAST(m.h AS DOUBLE), 0) AS hours,
       coalesce(TRY_CAST(m.extra AS DOUBLE), 0) AS extra_minutes,
       coalesce(TRY_CAST(m.plain AS DOUBLE), 0) AS plain_minutes,
       CASE WHEN plain_minutes = 0 THEN hours * 60 + extra_minutes ELSE plain_minutes END AS running_time
FROM found
