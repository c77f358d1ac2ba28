-- One device row per id: the smallest report, nulls last.
SELECT device_id, browser_type, browser_version_major, os_type, device_type FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type NULLS LAST,
    os_type NULLS LAST, device_type NULLS LAST, browser_version_major NULLS LAST) AS rn
  FROM devices) WHERE rn = 1
