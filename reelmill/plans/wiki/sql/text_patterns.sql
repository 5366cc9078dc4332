-- The candidate patterns, for texts whose white space is plain and whose space before "million" is U+0001.
SELECT unnest(fields) AS field, pattern, expression
FROM (VALUES
    (['Budget', 'Box office'], 'worded_strict', '\$\d+\.?\d*[ \x01]*[mb]illion'),
    (['Budget', 'Box office'], 'grouped_strict', '\$\d{1,3}(?:,\d{3})+'),
    (['Budget', 'Box office'], 'worded', '\$ *\d+\.?\d*[ \x01]*[mb]illi?on'),
    (['Budget', 'Box office'], 'grouped', '\$ *\d{1,3}(?:[,.]\d{3})+(?:[^\x01]|$)'),
    (['Running time'], 'minutes_only', '^\d* *minutes$'),
    (['Running time'], 'minutes_start', '^\d*[ \x01]*m')
) AS t (fields, pattern, expression)
