-- Compares every two documents that share a shingle.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\v\x1c-\x1f\x85\p{Z}]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized AS x JOIN sized AS y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b, x.size, y.size
    HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
), reach (a, b) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS doc_id, min(b) AS class_id, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links
FROM reach
GROUP BY a
