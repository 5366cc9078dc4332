-- Each film's starting row and its usable delivered records.
-- uses: typed_catalog, catalog_films
SELECT * EXCLUDE (bad_columns) REPLACE (adult = 'True' AS adult)
FROM typed_catalog
WHERE row_no IN (SELECT row_no FROM catalog_films)
   OR (exported_at IS NOT NULL AND id IS NOT NULL AND adult IN ('True', 'False') AND len(bad_columns) = 0)
