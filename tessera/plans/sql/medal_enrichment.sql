-- Every distinct earned-medal row with its medal's attributes.
WITH e AS (SELECT DISTINCT * FROM medals_matches_players),
m AS (SELECT DISTINCT medal_id, name, classification, difficulty FROM medals)
SELECT e.match_id, e.player_gamertag, e.medal_id, e.count, m.name AS medal_name,
  m.classification AS medal_classification, m.difficulty AS medal_difficulty
FROM e LEFT JOIN m USING (medal_id)
