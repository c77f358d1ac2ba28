-- Monthly profit with counts of repeated, rejected and accepted lines.
WITH n AS (SELECT *, row_number() OVER (PARTITION BY l) AS copy FROM lineitem l),
p AS (SELECT DISTINCT ON (p_partkey) * FROM part ORDER BY p_partkey, p_type NULLS FIRST, p_retailprice NULLS FIRST),
j AS (SELECT CAST(date_trunc('month', CAST(n.l_shipdate AS DATE)) AS DATE) AS month,
    CAST(n.l_shipdate AS DATE) AS day, n.copy, l_extendedprice AS price,
    l_extendedprice * (1 - l_discount) - l_quantity * p_retailprice AS net,
    coalesce(l_quantity >= 0 AND l_extendedprice >= 0 AND l_discount BETWEEN 0 AND 1
      AND p_type IS NOT NULL AND p_retailprice IS NOT NULL, false) AS good
  FROM n LEFT JOIN p ON p.p_partkey = n.l_partkey WHERE n.l_shipdate IS NOT NULL),
g AS (SELECT month, count(*) AS rows_read, count(*) FILTER (copy > 1) AS duplicates,
    count(*) FILTER (copy = 1 AND NOT good) AS rejected, count(*) FILTER (copy = 1 AND good) AS accepted,
    coalesce(sum(price) FILTER (copy = 1 AND good), 0) AS revenue,
    coalesce(sum(net) FILTER (copy = 1 AND good), 0) AS net_profit,
    CAST(day(last_day(month)) - count(DISTINCT day) FILTER (copy = 1 AND good) AS INTEGER) AS missing_days
  FROM j GROUP BY month)
SELECT g.*, coalesce(g.net_profit < q.net_profit, false) AS is_drop,
  g.rejected = 0 AND g.missing_days = 0 AS is_complete
FROM g LEFT JOIN g q ON q.month + INTERVAL 1 MONTH = g.month
