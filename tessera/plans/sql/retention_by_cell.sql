-- Share of January's new users active 28 or more days after their first day.
WITH h AS (SELECT user_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, min(day) AS first_day, max(day) AS last_day FROM h WHERE day IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell, count(*) AS cohort_users,
  count(*) FILTER (WHERE datediff('day', first_day, last_day) >= 28) AS retained_users,
  (count(*) FILTER (WHERE datediff('day', first_day, last_day) >= 28))::DOUBLE / count(*) AS retention_rate
FROM u WHERE date_trunc('month', first_day) = DATE '2023-01-01' GROUP BY 1
