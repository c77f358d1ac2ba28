-- Host-days in the first quarter of 2023 without a hit.
WITH h AS (SELECT host, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE host IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY) g(d))
SELECT hosts.host, cal.day AS missing_day
FROM (SELECT DISTINCT host FROM h) hosts CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.host = hosts.host AND h.day = cal.day)
