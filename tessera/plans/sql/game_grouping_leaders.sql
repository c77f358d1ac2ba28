-- The top row of each grouping set, ties to the smallest names, nulls last.
WITH d AS (SELECT DISTINCT * FROM game_details),
g AS (SELECT DISTINCT ON (game_id) * FROM games),
j AS (SELECT d.*, g.season, g.home_team_id, g.visitor_team_id, g.home_team_wins,
        coalesce((d.team_id = g.home_team_id AND g.home_team_wins = 1)
              OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0), false) AS won
      FROM d JOIN g USING (game_id)),
s AS (SELECT CASE WHEN grouping(player_name, team_abbreviation, season) = 1 THEN 'player_team'
                  WHEN grouping(player_name, team_abbreviation, season) = 2 THEN 'player_season'
                  ELSE 'team' END AS grouping_set,
        player_name, team_abbreviation, season,
        CAST(coalesce(sum(pts), 0) AS BIGINT) AS total_points,
        count(DISTINCT CASE WHEN won THEN game_id END) AS total_wins
      FROM j
      GROUP BY GROUPING SETS ((player_name, team_abbreviation), (player_name, season),
                              (team_abbreviation))),
v AS (SELECT *, CASE WHEN grouping_set = 'team' THEN total_wins ELSE total_points END AS value,
        row_number() OVER (PARTITION BY grouping_set ORDER BY
          CASE WHEN grouping_set = 'team' THEN total_wins ELSE total_points END DESC,
          player_name ASC NULLS LAST, team_abbreviation ASC NULLS LAST, season ASC NULLS LAST)
          AS rn
      FROM s)
SELECT CASE grouping_set WHEN 'player_team' THEN 'player_team_points'
         WHEN 'player_season' THEN 'player_season_points' ELSE 'team_wins' END AS question,
  player_name, team_abbreviation, season, value
FROM v WHERE rn = 1
