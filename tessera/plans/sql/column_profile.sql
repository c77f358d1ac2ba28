-- Rows, nulls and distinct values of every page-hit column.
SELECT 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls,
  count(DISTINCT user_id) AS distinct_values FROM web_events
UNION ALL SELECT 'device_id', count(*), count(*) - count(device_id), count(DISTINCT device_id) FROM web_events
UNION ALL SELECT 'referrer', count(*), count(*) - count(referrer), count(DISTINCT referrer) FROM web_events
UNION ALL SELECT 'host', count(*), count(*) - count(host), count(DISTINCT host) FROM web_events
UNION ALL SELECT 'url', count(*), count(*) - count(url), count(DISTINCT url) FROM web_events
UNION ALL SELECT 'event_time', count(*), count(*) - count(event_time), count(DISTINCT event_time) FROM web_events
