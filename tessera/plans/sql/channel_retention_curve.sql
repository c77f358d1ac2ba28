-- Weekly retention of new users by the channel of their earliest hit.
WITH h AS (SELECT user_id, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts,
    CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    WHEN strpos(referrer, 'google') > 0 THEN 'Google'
    WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
    WHEN strpos(referrer, 'brightpath') > 0 OR strpos(referrer, 'bpacademy') > 0 THEN 'On Site'
    ELSE 'Other' END AS channel
  FROM web_events WHERE user_id IS NOT NULL),
d AS (SELECT *, CAST(ts AS DATE) AS day FROM h WHERE ts IS NOT NULL),
f AS (SELECT user_id, min(ts) AS ts FROM d GROUP BY user_id),
u AS (SELECT f.user_id, CAST(f.ts AS DATE) AS first_day, min(d.channel) AS channel
  FROM f JOIN d ON d.user_id = f.user_id AND d.ts = f.ts GROUP BY 1, 2),
k AS (SELECT u.*, CAST(r.r AS INTEGER) AS weeks_since_first FROM u, range(0, 60) r(r)
  WHERE first_day + CAST(7 * r.r + 6 AS INTEGER) <= (SELECT max(day) FROM d))
SELECT k.channel, k.weeks_since_first, count(*) AS eligible_users, count(a.user_id) AS active_users,
  count(a.user_id)::DOUBLE / count(*) AS retention_rate
FROM k LEFT JOIN (SELECT DISTINCT d.user_id, (d.day - u.first_day) // 7 AS week
                  FROM d JOIN u ON u.user_id = d.user_id) a
  ON a.user_id = k.user_id AND a.week = k.weeks_since_first
GROUP BY 1, 2
