-- Player states on a player x season grid from first season to the table's latest.
WITH a AS (SELECT DISTINCT player_name, season FROM player_seasons),
bounds AS (SELECT max(season) AS hi FROM a),
firsts AS (SELECT player_name, min(season) AS first FROM a GROUP BY player_name),
grid AS (SELECT f.player_name, CAST(s.s AS INTEGER) AS season, f.first
         FROM firsts f, bounds b, range(f.first, b.hi + 1) s(s)),
st AS (SELECT g.*, (SELECT max(season) FROM a WHERE a.player_name = g.player_name
                                           AND a.season <= g.season) AS last_active,
         EXISTS (SELECT 1 FROM a WHERE a.player_name = g.player_name AND a.season = g.season)
           AS active,
         EXISTS (SELECT 1 FROM a WHERE a.player_name = g.player_name AND a.season = g.season - 1)
           AS active_prev
       FROM grid g)
SELECT player_name, season, first AS first_active_season, last_active AS last_active_season,
  CASE WHEN season = first THEN 'New'
       WHEN active AND active_prev THEN 'Continued Playing'
       WHEN active THEN 'Returned from Retirement'
       WHEN last_active = season - 1 THEN 'Retired'
       ELSE 'Stayed Retired' END AS yearly_active_state
FROM st
