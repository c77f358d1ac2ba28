-- Playlist with the most distinct matches.
SELECT playlist_id, count(DISTINCT match_id) AS matches FROM matches
WHERE playlist_id IS NOT NULL GROUP BY playlist_id ORDER BY matches DESC, playlist_id LIMIT 1
