WITH numbered AS (
    SELECT row_number() OVER (ORDER BY record_no) - 1 AS position, record_no, record_json FROM wiki_records
)
SELECT 'head' AS section, * FROM numbered WHERE position < 5
UNION ALL SELECT 'tail', * FROM numbered WHERE position >= (SELECT count(*) - 5 FROM numbered)
UNION ALL SELECT 'slice', * FROM numbered WHERE position >= 3600 AND position < 3605
