-- Medal ids on more than one row, and their distinct rows.
WITH r AS (SELECT *, count(*) AS n FROM medals GROUP BY ALL)
SELECT medal_id, sum(n) AS rows, count(*) AS distinct_rows
FROM r GROUP BY medal_id HAVING sum(n) > 1
