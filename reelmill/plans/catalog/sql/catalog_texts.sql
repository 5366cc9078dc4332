-- The catalog's rows, which have a row_no, and the well-formed delivered records, which have a line_no.
-- uses: catalog_feed_records
SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no)), '') FROM film_catalog
UNION ALL BY NAME
SELECT * EXCLUDE (malformed) FROM catalog_feed_records WHERE NOT malformed
