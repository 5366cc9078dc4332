-- Compares every pair. DuckDB's edit distance counts bytes, so the texts are compared by their ends.
-- uses: clean_wiki_records, clean_catalog, match_sources
WITH leftovers AS (
    SELECT record_no, NULL AS row_no, title, release_date
    FROM clean_wiki_records ANTI JOIN match_sources USING (record_no)
    UNION ALL
    SELECT NULL, row_no, title, release_date FROM clean_catalog ANTI JOIN match_sources USING (row_no)
), simple AS (
    SELECT *, year(release_date) AS year,
           regexp_replace(lower(regexp_replace(title, '\([^)]*\)', '', 'g')), '[^\p{L}0-9]', '', 'g') AS text
    FROM leftovers
), candidates AS (
    SELECT w.record_no, c.row_no, w.title AS title_wiki, c.title AS title_kaggle,
           CAST(w.text <> c.text AS INTEGER) AS edits, CAST(abs(w.year - c.year) AS INTEGER) AS year_gap
    FROM (FROM simple WHERE record_no IS NOT NULL AND text <> '') AS w
    JOIN (FROM simple WHERE row_no IS NOT NULL AND text <> '') AS c ON c.year BETWEEN w.year - 1 AND w.year + 1
    WHERE abs(length(w.text) - length(c.text)) <= 1 AND list_bool_or(list_transform(
        range(greatest(length(w.text), length(c.text))),
        lambda i: left(w.text, i) = left(c.text, i)
              AND right(w.text, greatest(length(w.text), length(c.text)) - i - 1)
                = right(c.text, greatest(length(w.text), length(c.text)) - i - 1)))
)
SELECT * FROM candidates
