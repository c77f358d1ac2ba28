-- Teams tied at the most wins in any 90 consecutive games.
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL),
tg AS (SELECT game_id, game_date_est, home_team_id AS team_id,
         CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS won FROM g
       UNION ALL
       SELECT game_id, game_date_est, visitor_team_id,
         CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM g),
r AS (SELECT team_id, sum(won) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
        ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS w90 FROM tg),
best AS (SELECT team_id, max(w90) AS max_wins_90 FROM r GROUP BY team_id)
SELECT team_id, CAST(max_wins_90 AS BIGINT) AS max_wins_90 FROM best
WHERE max_wins_90 = (SELECT max(max_wins_90) FROM best)
