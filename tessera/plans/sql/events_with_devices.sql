-- Every hit with channel and its device's attributes (null when unknown).
WITH d AS (
  SELECT device_id, browser_type, os_type, device_type FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type NULLS LAST,
      os_type NULLS LAST, device_type NULLS LAST, browser_version_major NULLS LAST) AS rn
    FROM devices) WHERE rn = 1)
SELECT e.user_id, e.device_id, e.referrer, e.host, e.url,
  coalesce(try_strptime(e.event_time, '%Y-%m-%d %H:%M:%S.%f'),
           try_strptime(e.event_time, '%Y-%m-%d %H:%M:%S')) AS event_time,
  CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    WHEN strpos(referrer, 'google') > 0 THEN 'Google'
    WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
    WHEN strpos(referrer, 'brightpath') > 0 OR strpos(referrer, 'bpacademy') > 0 THEN 'On Site'
    ELSE 'Other' END AS channel,
  d.browser_type,
  CASE WHEN strpos(lower(d.browser_type), 'bot') > 0 THEN 'Bot' ELSE d.browser_type END
    AS browser_class,
  d.os_type, d.device_type
FROM web_events e LEFT JOIN d ON e.device_id = d.device_id
