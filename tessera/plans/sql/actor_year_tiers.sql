-- Per actor and year: smallest name, counted rows, mean rating and tier.
WITH f AS (SELECT DISTINCT * FROM actor_films)
SELECT actorid, year, min(actor) AS actor, count(*) AS films,
  avg(CAST(rating AS DOUBLE)) AS avg_rating,
  CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star'
       WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
       WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM f GROUP BY actorid, year
