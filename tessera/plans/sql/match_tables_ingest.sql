-- Rows loaded per table: every input row, repeats included.
SELECT 'matches' AS table_name, count(*) AS rows_loaded FROM matches
UNION ALL SELECT 'match_details', count(*) FROM match_details
UNION ALL SELECT 'medals_matches_players', count(*) FROM medals_matches_players
UNION ALL SELECT 'medals', count(*) FROM medals
UNION ALL SELECT 'maps', count(*) FROM maps
