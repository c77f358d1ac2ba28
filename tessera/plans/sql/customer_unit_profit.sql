-- Orders and net profit of every customer, with the test cell.
WITH l AS (SELECT l.l_orderkey, l.l_extendedprice * (1 - l.l_discount) - l.l_quantity * p.p_retailprice AS net
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_quantity >= 0 AND l.l_extendedprice >= 0 AND l.l_discount BETWEEN 0 AND 1
    AND l.l_shipdate IS NOT NULL AND p.p_type IS NOT NULL AND p.p_retailprice IS NOT NULL),
o AS (SELECT o_orderkey, min(o_custkey) AS o_custkey FROM orders GROUP BY o_orderkey),
p AS (SELECT o.o_custkey, count(DISTINCT l.l_orderkey) AS orders, sum(l.net) AS net_profit
  FROM l JOIN o ON o.o_orderkey = l.l_orderkey GROUP BY 1),
unit_profit AS (SELECT c.c_custkey, CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(c.c_custkey AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell,
    coalesce(p.orders, 0) AS orders, coalesce(p.net_profit, 0) AS net_profit
  FROM (SELECT DISTINCT c_custkey FROM customer) c LEFT JOIN p ON p.o_custkey = c.c_custkey)
SELECT * FROM unit_profit
