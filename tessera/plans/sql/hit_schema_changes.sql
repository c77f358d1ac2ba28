-- Types of every top-level field of the valid JSON objects in the topic.
WITH v AS (SELECT msg_offset, value AS j FROM hit_stream
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
declared AS (SELECT unnest(['ip', 'event_time', 'referrer', 'host', 'url', 'geodata']) AS field),
k AS (SELECT msg_offset, j, unnest(json_keys(j)) AS field FROM v),
f AS (SELECT msg_offset, field, json_type(json_extract(j, '$."' || field || '"')) AS t FROM k
      UNION ALL
      SELECT msg_offset, field, 'MISSING' FROM v, declared
      WHERE NOT list_contains(json_keys(j), field))
SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' WHEN 'MISSING' THEN 'missing' ELSE 'number' END AS found_type,
  count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  field IN (SELECT field FROM declared) AND found_type IN ('string', 'null') AS is_expected
FROM f GROUP BY 1, 2
