-- Salted-hash bucket and cell of every user.
SELECT user_id,
  CAST(CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
  CASE WHEN CAST(('0x' || substr(md5('course_cta:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25 THEN 'treatment' ELSE 'control' END AS cell
FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)
