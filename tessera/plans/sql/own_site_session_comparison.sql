-- Mean hits per session on the site's own hosts, together and per host.
WITH p AS (SELECT msg_offset, value, json_valid(value) AND json_type(value) = 'OBJECT' AS ok FROM hit_stream),
j AS (SELECT msg_offset, CAST(value AS JSON) AS v FROM p WHERE ok),
f AS (SELECT msg_offset, v->>'ip' AS ip, v->>'event_time' AS et, v->>'referrer' AS referrer,
        v->>'host' AS host, v->>'url' AS url, v->>'geodata' AS geodata FROM j),
hits AS (SELECT msg_offset, ip,
        CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
             THEN coalesce(try_strptime(et, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(et, '%Y-%m-%dT%H:%M:%SZ')) END AS event_time,
        referrer, host, url, geodata FROM f),
sess AS (SELECT min(event_time) AS session_start, host, ip,
          max(event_time) + INTERVAL 300 SECOND AS session_end, count(*) AS num_hits
        FROM (SELECT *, sum(brk) OVER (PARTITION BY host, ip ORDER BY event_time, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
              FROM (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                        OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS brk
                    FROM hits WHERE event_time IS NOT NULL
                    WINDOW w AS (PARTITION BY host, ip ORDER BY event_time, msg_offset)) b) s
        GROUP BY host, ip, sid)
SELECT CASE WHEN grouping(host) = 1 THEN 'site' ELSE 'host' END AS scope, host,
  count(*) AS sessions, avg(num_hits)::DOUBLE AS avg_hits
FROM sess WHERE strpos(host, 'brightpath') > 0 OR strpos(host, 'bpacademy') > 0
GROUP BY GROUPING SETS ((), (host))
