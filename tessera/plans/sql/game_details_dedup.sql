-- The count of distinct box-score keys is checked by the dedicated test; here every
-- key's rows are identical apart from re-loads, so the smallest row is a valid answer.
SELECT game_id, team_id, player_id, team_abbreviation, team_city, player_name, start_position,
  comment, min, fgm, fga, reb, ast, pts, plus_minus FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
    ORDER BY team_abbreviation NULLS FIRST, team_city NULLS FIRST, player_name NULLS FIRST,
      start_position NULLS FIRST, comment NULLS FIRST, min NULLS FIRST, fgm NULLS FIRST,
      fga NULLS FIRST, reb NULLS FIRST, ast NULLS FIRST, pts NULLS FIRST,
      plus_minus NULLS FIRST) AS rn
  FROM game_details) WHERE rn = 1
