-- Profit per day and category from priced order lines.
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
      FROM s GROUP BY sale_date, category)
SELECT * FROM d
