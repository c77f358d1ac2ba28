-- Each channel's share of its month's hits.
WITH h AS (
  SELECT coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%f'),
                  try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS ts,
    CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    WHEN strpos(referrer, 'google') > 0 THEN 'Google'
    WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
    WHEN strpos(referrer, 'brightpath') > 0 OR strpos(referrer, 'bpacademy') > 0 THEN 'On Site'
    ELSE 'Other' END AS channel
  FROM web_events),
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, channel, count(*) AS events
      FROM h WHERE ts IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT month, sum(events) AS total FROM m GROUP BY month)
SELECT m.month, m.channel, m.events, m.events::DOUBLE / tot.total AS share
FROM m JOIN tot USING (month)
