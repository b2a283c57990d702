-- Three-zone decision with amount- and tier-adjusted thresholds per parsed ingest event.
WITH p AS (
  SELECT request_id, received_at,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a0,
         upper(json_extract_string(body, '$.features.customer_tier')) AS tier0
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), b AS (
  SELECT request_id, received_at, greatest(CASE WHEN a0 IS NULL OR isnan(a0) THEN 0.0 ELSE a0 END, 0.0) AS a,
         CASE WHEN tier0 IN ('VIP', 'NEW') THEN tier0 ELSE 'NORMAL' END AS tier
  FROM p
), t AS (
  SELECT *, least(1.0, a / 5000) AS s,
         CASE WHEN a < 50 THEN least(0.35 * 1.2, 0.9) WHEN a > 1000 THEN greatest(0.35 * 0.7, 0.1) ELSE 0.35 END
           * CASE tier WHEN 'VIP' THEN 1.3 WHEN 'NEW' THEN 0.8 ELSE 1.0 END AS lo0,
         CASE WHEN a < 50 THEN least(0.65 * 1.2, 0.95) WHEN a > 1000 THEN greatest(0.65 * 0.7, 0.3) ELSE 0.65 END
           * CASE tier WHEN 'VIP' THEN 1.3 WHEN 'NEW' THEN 0.8 ELSE 1.0 END AS hi0
  FROM b
), z AS (SELECT *, round(least(lo0, 0.9 * hi0), 4) AS low, round(hi0, 4) AS high FROM t)
SELECT request_id, low, high,
       CASE WHEN s < low THEN 'ALLOW' WHEN s < high THEN 'REVIEW' ELSE 'BLOCK' END AS zone,
       list_filter([CASE WHEN a < 50 THEN 'small_amount' WHEN a > 1000 THEN 'large_amount' END,
                    CASE tier WHEN 'VIP' THEN 'tier_vip' WHEN 'NEW' THEN 'tier_new' END, 'score'], lambda x: x IS NOT NULL) AS reasons,
       CASE WHEN s >= low AND s < high THEN received_at + INTERVAL 15 MINUTES END AS expires_at
FROM z
