-- uses: select_film_records, money_texts, parse_money_text, parse_running_times, text_patterns
WITH texts AS (
    SELECT record_no, field, t.raw_text, amount AS parsed,
           CASE field WHEN 'Budget' THEN upper_bound ELSE t.raw_text END AS tested,
           CASE field WHEN 'Budget' THEN ['worded', 'grouped'] ELSE ['worded_strict', 'grouped_strict'] END AS usual
    FROM money_texts AS t JOIN parse_money_text USING (record_no, field)
    UNION ALL
    SELECT record_no, 'Running time', raw_text, running_time, raw_text, ['minutes_start'] FROM parse_running_times
)
SELECT record_no, field, raw_text, parsed
FROM texts SEMI JOIN select_film_records USING (record_no) JOIN text_patterns USING (field)
WHERE list_contains(usual, pattern)
GROUP BY ALL
HAVING NOT bool_or(regexp_matches(
    regexp_replace(regexp_replace(tested, '[\s\v\x85\p{Z}]', ' ', 'g'), ' ([mb]illion)', chr(1) || '\1', 'gi'),
    expression, 'i'))
