-- Highest average kills per game; ties to the smallest gamertag.
SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(*) AS games
FROM (SELECT DISTINCT * FROM match_details) WHERE player_total_kills IS NOT NULL
GROUP BY player_gamertag ORDER BY avg_kills DESC, player_gamertag LIMIT 1
