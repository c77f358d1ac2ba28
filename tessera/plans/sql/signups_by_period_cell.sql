-- New users per cell and month of first hit.
WITH h AS (SELECT user_id, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM web_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, min(ts) AS first_ts FROM h WHERE ts IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell, CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS signups
FROM u GROUP BY 1, 2
