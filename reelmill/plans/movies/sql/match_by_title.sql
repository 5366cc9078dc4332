-- uses: title_candidates
SELECT *, count(*) OVER (PARTITION BY record_no) AS n_candidates
FROM title_candidates
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY edits, year_gap, row_no) = 1
