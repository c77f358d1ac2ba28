-- Map with the most distinct matches, with its name.
WITH t AS (SELECT mapid, count(DISTINCT match_id) AS matches FROM matches
           GROUP BY mapid ORDER BY matches DESC, mapid LIMIT 1)
SELECT t.mapid, maps.name, t.matches FROM t LEFT JOIN maps USING (mapid)
