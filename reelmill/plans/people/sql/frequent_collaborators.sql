-- uses: film_people_credits, clean_wiki_records
WITH crews AS (
    SELECT person, imdb_id, release_date, count(*) OVER (PARTITION BY person) AS n_films
    FROM (SELECT DISTINCT person, imdb_id FROM film_people_credits) JOIN clean_wiki_records USING (imdb_id)
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_shared, a.n_films AS n_films_a,
       b.n_films AS n_films_b, min(a.release_date) AS first_release, max(a.release_date) AS last_release
FROM crews AS a JOIN crews AS b ON a.imdb_id = b.imdb_id AND a.person < b.person
GROUP BY ALL
HAVING count(*) >= 2
