-- Mean visit length per cell, sessions split at gaps over 300 seconds.
WITH h AS (SELECT user_id, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM web_events WHERE user_id IS NOT NULL),
h2 AS (SELECT * FROM h WHERE ts IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000
                THEN 1 ELSE 0 END AS brk
      FROM h2 WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM b),
sess AS (SELECT user_id, sid, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS len FROM s GROUP BY user_id, sid)
SELECT CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell, count(DISTINCT user_id) AS users, count(*) AS sessions,
  avg(len) AS avg_session_seconds
FROM sess GROUP BY 1
