-- uses: numbered_good_lines
WITH lines AS (
    SELECT file_no, csv_text IN ('', 'userId,movieId,rating,timestamp') AS skipped, g.line_no IS NOT NULL AS good,
           CASE WHEN user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_epoch BETWEEN 1 AND 4102444799
                     AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
                THEN make_timestamp(rated_epoch * 1000000) END AS valid_at
    FROM rating_feed AS f LEFT JOIN numbered_good_lines AS g ON g.line_no = f.line_no
)
SELECT file_no, count(*) AS n_lines, count(*) FILTER (skipped) AS n_skipped,
       count(*) FILTER (NOT skipped AND NOT good) AS n_quarantined, count(*) FILTER (good) AS n_good,
       count(valid_at) AS n_valid, min(valid_at) AS first_at, max(valid_at) AS last_at
FROM lines
GROUP BY file_no
