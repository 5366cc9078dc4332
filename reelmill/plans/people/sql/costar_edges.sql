-- Every ordered pair of co-stars.
-- uses: film_people_credits
SELECT DISTINCT a.person, b.person AS costar
FROM film_people_credits AS a JOIN film_people_credits AS b USING (imdb_id, role)
WHERE role = 'starring' AND a.person <> b.person
