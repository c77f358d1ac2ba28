-- Users per day and state, counted from the user x day grid.
WITH a AS (SELECT DISTINCT user_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE user_id IS NOT NULL),
a2 AS (SELECT * FROM a WHERE day IS NOT NULL AND day <= DATE '2023-03-31'),
firsts AS (SELECT user_id, min(day) AS first FROM a2 GROUP BY user_id),
grid AS (SELECT f.user_id, CAST(d.d AS DATE) AS day, f.first
         FROM firsts f, generate_series(f.first, DATE '2023-03-31', INTERVAL 1 DAY) d(d)),
j AS (SELECT g.user_id, g.day, g.first, max(a2.day) AS last_active,
        bool_or(a2.day = g.day) AS active, bool_or(a2.day = g.day - 1) AS active_prev
      FROM grid g JOIN a2 ON a2.user_id = g.user_id AND a2.day <= g.day
      GROUP BY g.user_id, g.day, g.first),
life AS (SELECT user_id, day, first AS first_active_day, last_active AS last_active_day,
  CASE WHEN day = first THEN 'New'
       WHEN active AND active_prev THEN 'Continued'
       WHEN active THEN 'Returned'
       WHEN last_active = day - 1 THEN 'Churned'
       ELSE 'Stayed Churned' END AS state
  FROM j)
SELECT day, state, count(*) AS users FROM life
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY day, state
