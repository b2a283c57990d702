-- Trailing-hour count per user, first-seen device or location, and night flag per parsed ingest event.
WITH ev AS (
  SELECT request_id, NULLIF(json_extract_string(body, '$.external_user_id'), '') AS u,
         json_extract_string(body, '$.device_info') AS dev, json_extract_string(body, '$.ip_address') AS ip,
         COALESCE(CAST(TRY_CAST(json_extract_string(body, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP),
                  CAST(received_at AS TIMESTAMP)) AS t
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), f AS (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY t, request_id) AS k,
         COUNT(*) OVER (PARTITION BY u ORDER BY t RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS c1h,
         row_number() OVER (PARTITION BY u, dev ORDER BY t, request_id) AS kd,
         row_number() OVER (PARTITION BY u, ip ORDER BY t, request_id) AS ki
  FROM ev WHERE u IS NOT NULL
)
SELECT request_id, u AS external_user_id, CAST(c1h AS BIGINT) AS txn_count_1h,
       k > 1 AND dev IS NOT NULL AND dev <> '' AND kd = 1 AS device_changed,
       k > 1 AND ip IS NOT NULL AND ip <> '' AND ki = 1 AS location_changed,
       hour(t) >= 22 OR hour(t) < 6 AS is_night
FROM f
