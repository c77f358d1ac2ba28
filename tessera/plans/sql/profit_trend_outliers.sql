-- Daily net profit against the trailing 28 days that have data.
WITH s AS (SELECT CAST(l.l_shipdate AS DATE) AS sale_date, p.p_type AS category, l.l_quantity AS units,
        l.l_extendedprice AS revenue, l.l_extendedprice * (1 - l.l_discount) AS net_revenue,
        l.l_quantity * p.p_retailprice AS cost
      FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
      WHERE l.l_quantity >= 0 AND l.l_extendedprice >= 0 AND l.l_discount BETWEEN 0 AND 1
        AND l.l_shipdate IS NOT NULL AND p.p_type IS NOT NULL AND p.p_retailprice IS NOT NULL),
d AS (SELECT sale_date, category, sum(revenue) AS revenue, sum(cost) AS cost,
        sum(revenue) - sum(cost) AS gross_profit, sum(net_revenue) - sum(cost) AS net_profit,
        sum(units) AS units,
        CASE WHEN sum(units) <> 0 THEN (sum(net_revenue) - sum(cost)) / sum(units) END AS profit_per_unit
      FROM s GROUP BY sale_date, category),
t AS (SELECT sale_date, sum(net_profit) AS net_profit FROM d GROUP BY sale_date),
w AS (SELECT a.sale_date, a.net_profit, count(b.net_profit) AS n, avg(b.net_profit) AS mu,
        stddev_samp(b.net_profit) AS sd
      FROM t a LEFT JOIN t b ON b.sale_date BETWEEN a.sale_date - 28 AND a.sale_date - 1
      GROUP BY a.sale_date, a.net_profit),
z AS (SELECT sale_date, net_profit, CASE WHEN n >= 7 THEN mu END AS trailing_mean,
        CASE WHEN n >= 7 THEN sd END AS trailing_stddev FROM w)
SELECT *, CASE WHEN trailing_stddev <> 0 THEN (net_profit - trailing_mean) / trailing_stddev END AS z,
  coalesce(abs(CASE WHEN trailing_stddev <> 0 THEN (net_profit - trailing_mean) / trailing_stddev END) > 3, false) AS is_outlier
FROM z
