-- uses: wiki_cells
SELECT field, count(*) AS n_records,
       count(*) FILTER (kind = 'string') AS n_string,
       count(*) FILTER (kind = 'list') AS n_list,
       count(*) FILTER (kind = 'null') AS n_null,
       count(*) FILTER (kind IN ('number', 'boolean', 'object')) AS n_other,
       min(record_no) AS first_record_no,
       row_number() OVER (ORDER BY field) AS sort_no
FROM wiki_cells
GROUP BY field
