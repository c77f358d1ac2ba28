-- Monthly hits from LinkedIn and Instagram.
WITH h AS (
  SELECT coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts,
    CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    ELSE 'Other' END AS channel
  FROM web_events)
SELECT channel, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS events
FROM h WHERE ts IS NOT NULL AND channel IN ('LinkedIn', 'Instagram') GROUP BY 1, 2
