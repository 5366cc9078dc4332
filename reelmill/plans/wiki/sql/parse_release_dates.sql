-- uses: merged_cells
WITH forms AS (
    SELECT all_days, replace(form, 'MONTH', '(?:January|February|March|April|May|June|July|August|September|'
                                            || 'October|November|December)') AS form
    FROM (VALUES (false, 'MONTH_[123]\d,_\d{4}|\d{4}.[01]\d.[123]\d|MONTH_\d{4}|\d{4}'),
                 (true, 'MONTH_[0-3]?\d,_\d{4}|\d{4}.[01]\d.[0-3]\d|MONTH_\d{4}|\d{4}')) AS t (all_days, form)
), tokens AS (
    SELECT record_no, raw_text, all_days,
           regexp_replace(regexp_extract(raw_text, replace(form, '_', '[\s\v\x85\p{Z}]')),
                          '[\s\v\x85\p{Z}]', ' ', 'g') AS token
    FROM (SELECT *, unnest([false, true]) AS all_days FROM merged_cells
          WHERE field = 'Release date' AND raw_text IS NOT NULL)
    JOIN forms USING (all_days)
), dates AS (
    SELECT *, CASE WHEN regexp_extract(token, '\d{4}') <> '0000' THEN CAST(try_strptime(
        regexp_replace(token, '^(\d{4}).(\d\d).(\d\d)$', '\1-\2-\3'),
        ['%B %d, %Y', '%Y-%m-%d', '%B %Y', '%Y']) AS DATE) END AS day
    FROM tokens
)
SELECT record_no, raw_text,
       max(day) FILTER (NOT all_days) AS release_date, max(day) FILTER (all_days) AS release_date_all_days
FROM dates
GROUP BY record_no, raw_text
