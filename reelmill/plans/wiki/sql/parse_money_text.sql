-- DuckDB has no lookahead, so the space before "million" is first turned into the marker U+0001.
-- uses: money_texts
WITH spaced AS (
    SELECT *, regexp_replace(upper_bound, '[\s\v\x85\p{Z}]', ' ', 'g') AS plain FROM money_texts
), marked AS (
    SELECT *, regexp_replace(
        CASE WHEN field = 'Budget' THEN regexp_replace(plain, '\[\d+\] *', '', 'g') ELSE plain END,
        ' ([mb]illion)', chr(1) || '\1', 'gi') AS prepared
    FROM spaced
), found AS (
    SELECT *, regexp_extract(
        prepared, '(?i)\$ *(?:(\d+\.?\d*)[ \x01]*([mb])illi?on|(\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$))',
        ['worded', 'unit', 'grouped']) AS m
    FROM marked
)
SELECT record_no, field, raw_text,
       CASE lower(m.unit) WHEN 'm' THEN TRY_CAST(m.worded AS DOUBLE) * 1e6
                          WHEN 'b' THEN TRY_CAST(m.worded AS DOUBLE) * 1e9
                          ELSE TRY_CAST(replace(m.grouped, ',', '') AS DOUBLE) END AS amount
FROM found
