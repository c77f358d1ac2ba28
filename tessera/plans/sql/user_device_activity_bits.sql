-- Per user and day of March 2023, the day's bit value in the 32-day bitmap.
WITH h AS (SELECT user_id, device_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM web_events),
b AS (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL),
ubd AS (SELECT DISTINCT h.user_id, b.browser_type, h.day FROM h JOIN b USING (device_id)
        WHERE h.user_id IS NOT NULL AND h.day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
users AS (SELECT DISTINCT user_id FROM ubd),
ud AS (SELECT DISTINCT user_id, day FROM ubd)
SELECT u.user_id, CAST(c.d AS DATE) AS day,
  CASE WHEN ud.day IS NOT NULL
       THEN CAST(1 AS BIGINT) << (31 - datediff('day', CAST(c.d AS DATE), DATE '2023-03-31'))
       ELSE 0 END AS bit_value
FROM users u CROSS JOIN generate_series(DATE '2023-03-01', DATE '2023-03-31', INTERVAL 1 DAY) c(d)
LEFT JOIN ud ON ud.user_id = u.user_id AND ud.day = CAST(c.d AS DATE)
