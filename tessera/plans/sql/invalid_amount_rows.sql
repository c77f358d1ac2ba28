-- Order lines failing amount rules, with the failed rules in order.
WITH r AS (SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount,
  list_filter([CASE WHEN l_quantity IS NULL THEN 'null_quantity' END,
               CASE WHEN l_quantity < 0 THEN 'negative_quantity' END,
               CASE WHEN l_extendedprice IS NULL THEN 'null_price' END,
               CASE WHEN l_extendedprice < 0 THEN 'negative_price' END,
               CASE WHEN l_discount IS NULL OR l_discount < 0 OR l_discount > 1 THEN 'bad_discount' END],
              lambda x: x IS NOT NULL) AS failed_rules FROM lineitem)
SELECT * FROM r WHERE len(failed_rules) > 0
