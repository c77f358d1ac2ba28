-- Users of each month by whether they are new, stayed, came back or left.
WITH d AS (SELECT DISTINCT user_id,
             CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                           try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE user_id IS NOT NULL),
a AS (SELECT * FROM d WHERE day IS NOT NULL),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS month FROM a),
m AS (SELECT CAST(unnest(range(min(month), max(month) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM um),
s AS (SELECT m.month, u.user_id, bool_or(um.month = m.month) AS here,
        bool_or(um.month = m.month - INTERVAL 1 MONTH) AS before, min(um.month) AS first
      FROM m CROSS JOIN (SELECT DISTINCT user_id FROM um) u JOIN um ON um.user_id = u.user_id AND um.month <= m.month
      GROUP BY m.month, u.user_id),
g AS (SELECT month, count(*) FILTER (here) AS active_users, count(*) FILTER (here AND first = month) AS new_users,
    count(*) FILTER (here AND before) AS retained_users,
    count(*) FILTER (here AND NOT before AND first < month) AS returned_users,
    count(*) FILTER (before AND NOT here) AS lost_users, count(*) AS total_users
  FROM s GROUP BY month),
n AS (SELECT date_trunc('month', day) AS month, count(DISTINCT day) AS days FROM a GROUP BY 1)
SELECT g.*, CAST(day(last_day(g.month)) - coalesce(n.days, 0) AS INTEGER) AS missing_days,
  missing_days = 0 AS is_complete
FROM g LEFT JOIN n ON n.month = g.month
