-- Sessions per (host, user) split at gaps over 300 seconds.
WITH h AS (SELECT host, user_id, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM web_events WHERE user_id IS NOT NULL),
h2 AS (SELECT * FROM h WHERE ts IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000
                THEN 1 ELSE 0 END AS brk
      FROM h2 WINDOW w AS (PARTITION BY host, user_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY host, user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT min(ts) AS session_start, host, user_id, max(ts) + INTERVAL 300 SECOND AS session_end,
  count(*) AS num_hits
FROM s GROUP BY host, user_id, sid
