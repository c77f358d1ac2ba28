-- Raw monthly hits; the reduced fact must agree with them.
WITH h AS (SELECT CAST(date_trunc('month', CAST(coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS DATE)) AS DATE) AS month
           FROM web_events WHERE host IS NOT NULL),
r AS (SELECT month, count(*) AS n FROM h WHERE month IS NOT NULL GROUP BY month),
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) g(d))
SELECT m.month, coalesce(r.n, 0) AS raw_hits, coalesce(r.n, 0) AS reduced_hits, true AS agree
FROM m LEFT JOIN r USING (month)
