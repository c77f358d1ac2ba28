-- Each host's distinct active days up to 2023-03-31, newest first.
WITH h AS (SELECT DISTINCT host, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE host IS NOT NULL)
SELECT host, list(day ORDER BY day DESC) AS host_activity_datelist, DATE '2023-03-31' AS date
FROM h WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY host
