-- Box-score keys with more than one row, and their distinct payloads.
WITH r AS (SELECT *, count(*) AS n FROM game_details GROUP BY ALL)
SELECT game_id, team_id, player_id, sum(n) AS rows, count(*) AS distinct_rows
FROM r GROUP BY game_id, team_id, player_id HAVING sum(n) > 1
