-- Last 32 days of activity per user packed into one integer.
WITH h AS (SELECT user_id, device_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM web_events),
b AS (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL),
ubd AS (SELECT DISTINCT h.user_id, b.browser_type, h.day FROM h JOIN b USING (device_id)
        WHERE h.user_id IS NOT NULL AND h.day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
users AS (SELECT DISTINCT user_id FROM ubd),
ud AS (SELECT DISTINCT user_id, day FROM ubd),
packed AS (SELECT u.user_id, CAST(coalesce(sum(CAST(1 AS BIGINT) << (31 - datediff('day', ud.day, DATE '2023-03-31'))), 0) AS BIGINT) AS v
           FROM users u LEFT JOIN ud ON ud.user_id = u.user_id
             AND datediff('day', ud.day, DATE '2023-03-31') BETWEEN 0 AND 31
           GROUP BY u.user_id)
SELECT user_id, v AS datelist_int, lpad(bin(v), 32, '0') AS datelist_bits FROM packed
