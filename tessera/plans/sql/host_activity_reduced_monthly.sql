-- Per host and month, arrays of daily hits and distinct visitors over the whole month.
WITH h AS (SELECT host, user_id, CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
           FROM web_events WHERE host IS NOT NULL),
d AS (SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS uv FROM h
      WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY host, day),
m AS (SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
g AS (SELECT m.host, m.month, CAST(unnest(generate_series(m.month, last_day(m.month), INTERVAL 1 DAY)) AS DATE) AS day FROM m)
SELECT g.host, g.month, list(CAST(coalesce(d.hits, 0) AS BIGINT) ORDER BY g.day) AS hit_array,
  list(CAST(coalesce(d.uv, 0) AS BIGINT) ORDER BY g.day) AS unique_visitors_array
FROM g LEFT JOIN d ON d.host = g.host AND d.day = g.day GROUP BY g.host, g.month
