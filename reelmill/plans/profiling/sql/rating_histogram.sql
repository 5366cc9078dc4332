WITH finite AS (
    SELECT rating FROM ratings WHERE isfinite(rating)
), bins AS (
    SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin, low - margin AS lo, high + margin AS hi
    FROM (SELECT min(rating) AS low, max(rating) AS high, CASE WHEN low = high THEN 0.5 ELSE 0 END AS margin
          FROM finite)
    WHERE low IS NOT NULL
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 10 AS lower_edge, lo + bin * (hi - lo) / 10 AS upper_edge,
       (SELECT count(*) FROM finite WHERE least(floor(10 * (rating - lo) / (hi - lo)) + 1, 10) = bin) AS n
FROM bins
