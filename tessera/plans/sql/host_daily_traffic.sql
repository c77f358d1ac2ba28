-- Daily hits and distinct visitors per host.
WITH h AS (SELECT host, user_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM web_events)
SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM h WHERE host IS NOT NULL AND day IS NOT NULL GROUP BY host, day
