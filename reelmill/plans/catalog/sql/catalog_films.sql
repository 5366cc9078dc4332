-- uses: clean_catalog
SELECT * FROM clean_catalog WHERE id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
