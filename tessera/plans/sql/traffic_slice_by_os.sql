-- Monthly hits per channel for iOS devices only.
WITH d AS (
  SELECT device_id, os_type FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type NULLS LAST,
      os_type NULLS LAST, device_type NULLS LAST, browser_version_major NULLS LAST) AS rn
    FROM devices) WHERE rn = 1),
h AS (
  SELECT coalesce(try_strptime(e.event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(e.event_time, '%Y-%m-%d %H:%M:%S')) AS ts,
    CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    WHEN strpos(referrer, 'google') > 0 THEN 'Google'
    WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
    WHEN strpos(referrer, 'brightpath') > 0 OR strpos(referrer, 'bpacademy') > 0 THEN 'On Site'
    ELSE 'Other' END AS channel
  FROM web_events e JOIN d ON e.device_id = d.device_id WHERE d.os_type = 'iOS')
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, channel, count(*) AS events
FROM h WHERE ts IS NOT NULL GROUP BY 1, 2
