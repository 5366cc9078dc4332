-- uses: catalog_entries
SELECT id, * EXCLUDE (id, row_no, adult, line_no, exported_at), exported_at AS updated_at
FROM catalog_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, line_no DESC) = 1 AND NOT adult
