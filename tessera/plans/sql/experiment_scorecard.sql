-- Treatment against control on three unit-level metrics.
WITH h AS (SELECT user_id, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM web_events WHERE user_id IS NOT NULL),
h2 AS (SELECT * FROM h WHERE ts IS NOT NULL),
b AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 300000000 THEN 0 ELSE 1 END AS brk
  FROM h2 WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM b),
visits AS (SELECT user_id, sid, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS len FROM s GROUP BY 1, 2),
u AS (SELECT user_id, min(CAST(ts AS DATE)) AS a, max(CAST(ts AS DATE)) AS z FROM h2 GROUP BY 1),
l AS (SELECT l.l_orderkey, l.l_extendedprice * (1 - l.l_discount) - l.l_quantity * p.p_retailprice AS net
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_quantity >= 0 AND l.l_extendedprice >= 0 AND l.l_discount BETWEEN 0 AND 1
    AND l.l_shipdate IS NOT NULL AND p.p_type IS NOT NULL AND p.p_retailprice IS NOT NULL),
o AS (SELECT o_orderkey, min(o_custkey) AS o_custkey FROM orders GROUP BY o_orderkey),
p AS (SELECT o.o_custkey, count(DISTINCT l.l_orderkey) AS orders, sum(l.net) AS net_profit
  FROM l JOIN o ON o.o_orderkey = l.l_orderkey GROUP BY 1),
unit_profit AS (SELECT c.c_custkey, CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(c.c_custkey AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell,
    coalesce(p.orders, 0) AS orders, coalesce(p.net_profit, 0) AS net_profit
  FROM (SELECT DISTINCT c_custkey FROM customer) c LEFT JOIN p ON p.o_custkey = c.c_custkey),
m AS (SELECT 'session_seconds' AS metric, CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell, avg(len) AS v
  FROM visits GROUP BY user_id
  UNION ALL SELECT 'retained', CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END, CASE WHEN z - a >= 28 THEN 1 ELSE 0 END
  FROM u WHERE date_trunc('month', a) = DATE '2023-01-01'
  UNION ALL SELECT 'unit_profit', cell, net_profit FROM unit_profit),
g AS (SELECT metric, count(*) FILTER (cell = 'treatment') AS treatment_units,
    count(*) FILTER (cell = 'control') AS control_units,
    avg(v) FILTER (cell = 'treatment') AS treatment_mean, avg(v) FILTER (cell = 'control') AS control_mean,
    sqrt(var_samp(v) FILTER (cell = 'treatment') / count(*) FILTER (cell = 'treatment')
       + var_samp(v) FILTER (cell = 'control') / count(*) FILTER (cell = 'control')) AS se
  FROM m GROUP BY metric)
SELECT metric, treatment_units, control_units, treatment_mean, control_mean,
  treatment_mean - control_mean AS difference, se AS std_error,
  treatment_mean - control_mean - 1.96 * se AS ci_low,
  treatment_mean - control_mean + 1.96 * se AS ci_high,
  coalesce(abs(treatment_mean - control_mean) > 1.96 * se, false) AS is_significant
FROM g
