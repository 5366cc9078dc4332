-- uses: scaled_ratings
SELECT *, DATE '1970-01-01' + CAST(rated_epoch // 86400 AS INTEGER) AS day
FROM scaled_ratings
WHERE rated_epoch BETWEEN 1 AND 4102444799
