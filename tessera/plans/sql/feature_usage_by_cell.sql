-- Weekly feature uses and users per cell.
WITH h AS (SELECT user_id, url, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts, CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell FROM web_events WHERE user_id IS NOT NULL)
SELECT cell, CAST(date_trunc('week', ts) AS DATE) AS week, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN starts_with(url, '/courses') THEN user_id END) AS feature_users,
  count(*) FILTER (WHERE starts_with(url, '/courses')) AS feature_uses,
  count(DISTINCT CASE WHEN starts_with(url, '/courses') THEN user_id END)::DOUBLE
    / count(DISTINCT user_id) AS usage_rate
FROM h WHERE ts IS NOT NULL GROUP BY 1, 2
