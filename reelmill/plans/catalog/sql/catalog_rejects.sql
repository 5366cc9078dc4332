-- uses: typed_catalog, clean_catalog
SELECT row_no, CASE raw.adult WHEN 'True' THEN 'adult' WHEN 'False' THEN 'bad_value' ELSE 'bad_flag' END AS reason,
       bad_columns, raw.adult, raw.id, raw.title
FROM film_catalog AS raw JOIN typed_catalog USING (row_no) ANTI JOIN clean_catalog USING (row_no)
