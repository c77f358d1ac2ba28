-- Longest run of consecutive games over 10 points per player, by gaps and islands.
WITH g AS (SELECT DISTINCT ON (game_id) game_id, game_date_est FROM games),
pg AS (SELECT d.player_id, d.game_id, g.game_date_est, max(d.pts) AS points
       FROM game_details d JOIN g USING (game_id) GROUP BY 1, 2, 3),
names AS (SELECT d.player_id, min(d.player_name) AS player_name
          FROM game_details d JOIN g USING (game_id) GROUP BY 1),
n AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS rn,
        coalesce(points > 10, false) AS q FROM pg),
isl AS (SELECT player_id, rn - row_number() OVER (PARTITION BY player_id ORDER BY rn) AS grp
        FROM n WHERE q),
runs AS (SELECT player_id, count(*) AS len FROM isl GROUP BY player_id, grp)
SELECT names.player_id, names.player_name, CAST(coalesce(max(runs.len), 0) AS BIGINT) AS longest_streak
FROM names LEFT JOIN runs USING (player_id) GROUP BY names.player_id, names.player_name
