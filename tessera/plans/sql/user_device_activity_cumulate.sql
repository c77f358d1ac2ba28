-- Each user's active days per browser type, newest first, as a map.
WITH h AS (SELECT user_id, device_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM web_events),
b AS (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL),
ubd AS (SELECT DISTINCT h.user_id, b.browser_type, h.day FROM h JOIN b USING (device_id)
        WHERE h.user_id IS NOT NULL AND h.day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
users AS (SELECT DISTINCT user_id FROM ubd),
ud AS (SELECT DISTINCT user_id, day FROM ubd),
pb AS (SELECT user_id, browser_type, list(day ORDER BY day DESC) AS days FROM ubd GROUP BY 1, 2)
SELECT user_id, map_from_entries(list((browser_type, days))) AS device_activity_datelist,
  DATE '2023-03-31' AS date
FROM pb GROUP BY user_id
