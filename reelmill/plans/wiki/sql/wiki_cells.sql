-- One row per record and key, with the value's kind and its texts as a list.
WITH objects AS (
    SELECT record_no,
           CASE WHEN json_valid(record_json) AND regexp_matches(record_json, '^\s*\{')
                THEN record_json ELSE '{}' END AS record
    FROM wiki_records
)
SELECT record_no,
       c.key AS field,
       coalesce(CAST(c.value AS VARCHAR), 'null') AS cell,
       CASE c.type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind,
       CASE c.type WHEN 'VARCHAR' THEN [c.value ->> '$'] WHEN 'ARRAY' THEN c.value ->> '$[*]' END AS items
FROM objects, json_each(record) AS c
