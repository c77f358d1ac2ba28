-- Every yearly cumulative actor snapshot, 1970 to 2021, by a year grid.
WITH f AS (SELECT DISTINCT * FROM actor_films WHERE year BETWEEN 1970 AND 2021),
t AS (SELECT actorid, year, min(actor) AS actor,
        CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star'
             WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
             WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS quality_class
      FROM f GROUP BY actorid, year),
grid AS (SELECT a.actorid, CAST(y.y AS INTEGER) AS current_year
         FROM (SELECT actorid, min(year) AS first FROM f GROUP BY actorid) a,
              range(1970, 2022) y(y) WHERE y.y >= a.first),
films AS (SELECT g.actorid, g.current_year,
            list({'film': f.film, 'votes': f.votes, 'rating': f.rating, 'filmid': f.filmid}
                 ORDER BY f.year, f.filmid NULLS FIRST, f.film NULLS FIRST,
                          f.votes NULLS FIRST, f.rating NULLS FIRST) AS films
          FROM grid g JOIN f ON f.actorid = g.actorid AND f.year <= g.current_year
          GROUP BY g.actorid, g.current_year),
latest AS (SELECT g.actorid, g.current_year, max(t.year) AS ly
           FROM grid g JOIN t ON t.actorid = g.actorid AND t.year <= g.current_year
           GROUP BY g.actorid, g.current_year),
snap AS (SELECT l.actorid, l.current_year, t.actor, fi.films, t.quality_class,
           (l.ly = l.current_year) AS is_active
         FROM latest l JOIN t ON t.actorid = l.actorid AND t.year = l.ly
         JOIN films fi ON fi.actorid = l.actorid AND fi.current_year = l.current_year)
SELECT actorid, current_year, actor, films, quality_class, is_active FROM snap
