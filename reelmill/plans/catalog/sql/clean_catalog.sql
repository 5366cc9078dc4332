-- uses: typed_catalog
SELECT * EXCLUDE (adult, line_no, exported_at, bad_columns)
FROM typed_catalog
WHERE row_no IS NOT NULL AND adult = 'False' AND len(bad_columns) = 0
