-- Each distinct referrer (null included) with its channel and hit count.
SELECT referrer, CASE
    WHEN strpos(referrer, 'linkedin') > 0 OR strpos(referrer, 'lnkd.in') > 0 THEN 'LinkedIn'
    WHEN referrer IS NULL THEN 'Direct'
    WHEN strpos(referrer, 'instagram') > 0 THEN 'Instagram'
    WHEN strpos(referrer, 'google') > 0 THEN 'Google'
    WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
    WHEN strpos(referrer, 'brightpath') > 0 OR strpos(referrer, 'bpacademy') > 0 THEN 'On Site'
    ELSE 'Other' END AS channel,
  count(*) AS events
FROM web_events GROUP BY referrer
