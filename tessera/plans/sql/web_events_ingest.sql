-- Kept hits with typed time and date.
WITH h AS (SELECT user_id, device_id, referrer, host, url,
  coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS event_time
  FROM web_events)
SELECT *, CAST(event_time AS DATE) AS event_date FROM h WHERE event_time IS NOT NULL
