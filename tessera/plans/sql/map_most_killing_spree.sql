-- Map whose matches earned the most Killing Spree medals.
WITH e AS (SELECT DISTINCT * FROM medals_matches_players),
q AS (SELECT DISTINCT medal_id FROM medals WHERE name = 'Killing Spree'),
t AS (SELECT m.mapid, sum(e.count) AS medals FROM e JOIN q USING (medal_id)
      JOIN (SELECT DISTINCT match_id, mapid FROM matches) m ON m.match_id = e.match_id GROUP BY m.mapid
      ORDER BY medals DESC, m.mapid LIMIT 1)
SELECT t.mapid, maps.name, t.medals FROM t LEFT JOIN (SELECT DISTINCT ON (mapid) * FROM maps ORDER BY mapid) maps USING (mapid)
