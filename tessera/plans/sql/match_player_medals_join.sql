-- Player results x match attributes x medals earned.
WITH md AS (SELECT DISTINCT * FROM match_details), m AS (SELECT DISTINCT * FROM matches),
x AS (SELECT DISTINCT * FROM medals_matches_players),
j AS (SELECT md.match_id, md.player_gamertag, md.player_total_kills, md.player_total_deaths,
        m.is_team_game, m.playlist_id, m.completion_date, m.mapid, x.medal_id, x.count
      FROM md JOIN m ON md.match_id = m.match_id
      JOIN x ON x.match_id = md.match_id AND x.player_gamertag = md.player_gamertag)
SELECT * FROM j
