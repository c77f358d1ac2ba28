-- Usable hits of the raw topic: JSON objects with an ISO UTC event time.
WITH p AS (SELECT msg_offset, value, json_valid(value) AND json_type(value) = 'OBJECT' AS ok FROM hit_stream),
j AS (SELECT msg_offset, CAST(value AS JSON) AS v FROM p WHERE ok),
f AS (SELECT msg_offset, v->>'ip' AS ip, v->>'event_time' AS et, v->>'referrer' AS referrer,
        v->>'host' AS host, v->>'url' AS url, v->>'geodata' AS geodata FROM j),
hits AS (SELECT msg_offset, ip,
        CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
             THEN coalesce(try_strptime(et, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(et, '%Y-%m-%dT%H:%M:%SZ')) END AS event_time,
        referrer, host, url, geodata FROM f)
SELECT * FROM hits WHERE event_time IS NOT NULL
