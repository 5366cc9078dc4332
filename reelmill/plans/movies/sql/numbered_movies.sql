-- uses: movies_by_catalog
SELECT * FROM movies_by_catalog WHERE row_no IS NOT NULL
