-- Order lines recorded more than once.
WITH r AS (SELECT *, count(*) AS n FROM lineitem WHERE l_linenumber IS NOT NULL GROUP BY ALL)
SELECT l_orderkey, l_linenumber, sum(n) AS rows, count(*) AS distinct_rows
FROM r GROUP BY l_orderkey, l_linenumber HAVING sum(n) > 1
