-- Hits per browser class with at least 100 hits.
WITH d AS (
  SELECT device_id, browser_type FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type NULLS LAST,
      os_type NULLS LAST, device_type NULLS LAST, browser_version_major NULLS LAST) AS rn
    FROM devices) WHERE rn = 1)
SELECT CASE WHEN strpos(lower(d.browser_type), 'bot') > 0 THEN 'Bot' ELSE d.browser_type END
    AS browser_class, count(*) AS events
FROM web_events e LEFT JOIN d ON e.device_id = d.device_id
GROUP BY 1 HAVING count(*) >= 100
