-- uses: catalog_entries
WITH latest AS (
    SELECT *, (adult, title, release_date, runtime, budget, revenue) AS state
    FROM catalog_entries
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY line_no DESC) = 1
), changes AS (
    SELECT * FROM latest
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY exported_at NULLS FIRST)
)
SELECT id, CAST(row_number() OVER film AS INTEGER) AS version_no, exported_at AS valid_from,
       lead(exported_at) OVER film AS valid_to, adult, title, release_date, runtime, budget, revenue
FROM changes
WINDOW film AS (PARTITION BY id ORDER BY exported_at NULLS FIRST)
