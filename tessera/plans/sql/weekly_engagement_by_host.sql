-- Weekly active users per host, counted straight from the hits.
WITH h AS (SELECT DISTINCT host, user_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
  FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL)
SELECT host, CAST(date_trunc('week', day) AS DATE) AS week,
  count(DISTINCT user_id) AS weekly_active_users, count(*) AS user_days,
  count(*)::DOUBLE / count(DISTINCT user_id) AS avg_active_days
FROM h WHERE day IS NOT NULL GROUP BY 1, 2
