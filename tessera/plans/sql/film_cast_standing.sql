-- Each film's cast by the tier of the actor's latest rated year before the film.
WITH f AS (SELECT DISTINCT * FROM actor_films),
t AS (SELECT actorid, year, CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star'
    WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
    WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS tier
  FROM f WHERE year BETWEEN 1970 AND 2021 GROUP BY 1, 2),
c AS (SELECT DISTINCT filmid, year, actorid FROM f WHERE actorid IS NOT NULL),
s AS (SELECT c.filmid, c.year, c.actorid, arg_max(t.tier, t.year) AS tier
  FROM c LEFT JOIN t ON t.actorid = c.actorid AND t.year < c.year GROUP BY 1, 2, 3),
n AS (SELECT filmid, year, min(film) AS film FROM f GROUP BY 1, 2)
SELECT n.filmid, n.year, n.film, count(*) AS cast_size, count(*) FILTER (tier = 'star') AS stars,
  count(*) FILTER (tier = 'good') AS good, count(*) FILTER (tier = 'average') AS average,
  count(*) FILTER (tier = 'bad') AS bad, count(*) FILTER (tier IS NULL) AS newcomers
FROM n JOIN s ON s.filmid = n.filmid AND s.year = n.year GROUP BY 1, 2, 3
