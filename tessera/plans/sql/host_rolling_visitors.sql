-- Distinct visitors of each host in the 1, 7 and 28 days ending on each day.
WITH v AS (SELECT DISTINCT host, user_id,
             CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                           try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL),
visits AS (SELECT * FROM v WHERE day IS NOT NULL),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM visits)
SELECT v.host, d.day,
  count(DISTINCT v.user_id) FILTER (WHERE v.day = d.day) AS visitors_1d,
  count(DISTINCT v.user_id) FILTER (WHERE v.day > d.day - 7) AS visitors_7d,
  count(DISTINCT v.user_id) AS visitors_28d,
  visitors_1d / visitors_28d AS stickiness
FROM days d JOIN visits v ON v.day <= d.day AND v.day > d.day - 28
GROUP BY v.host, d.day
