-- Player results with match, map and medal attributes; players without medals stay.
WITH md AS (SELECT DISTINCT * FROM match_details), m AS (SELECT DISTINCT * FROM matches),
x AS (SELECT DISTINCT * FROM medals_matches_players),
mp AS (SELECT DISTINCT ON (mapid) * FROM maps ORDER BY mapid),
me AS (SELECT DISTINCT medal_id, name, classification, difficulty FROM medals)
SELECT md.match_id, md.player_gamertag, md.player_total_kills, md.player_total_deaths,
  m.is_team_game, m.playlist_id, m.completion_date, m.mapid, mp.name AS map_name,
  mp.description AS map_description, x.medal_id, x.count, me.name AS medal_name,
  me.classification AS medal_classification, me.difficulty AS medal_difficulty
FROM md JOIN m ON m.match_id = md.match_id
LEFT JOIN x ON x.match_id = md.match_id AND x.player_gamertag = md.player_gamertag
LEFT JOIN mp ON mp.mapid = m.mapid LEFT JOIN me ON me.medal_id = x.medal_id
