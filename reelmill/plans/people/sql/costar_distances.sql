-- uses: film_people_credits, costar_edges
WITH RECURSIVE actors AS (
    SELECT person, count(*) AS n_films FROM film_people_credits WHERE role = 'starring' GROUP BY person
), most_prolific AS (
    SELECT person FROM actors ORDER BY n_films DESC, person LIMIT 1
), reached (person, distance) USING KEY (person) AS (
    SELECT person, 0 FROM most_prolific
    UNION ALL
    SELECT DISTINCT costar, distance + 1
    FROM reached JOIN costar_edges USING (person)
    WHERE costar NOT IN (SELECT person FROM recurring.reached)
)
SELECT person, n_films, (SELECT person FROM most_prolific) AS centre, distance
FROM actors LEFT JOIN reached USING (person)
