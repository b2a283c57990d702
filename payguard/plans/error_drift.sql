-- False-positive and false-negative rates of analyst feedback over the 7 days up to the latest verdict.
WITH p AS (
  SELECT request_id, received_at, NULLIF(json_extract_string(body, '$.external_transaction_id'), '') AS txn,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a0,
         upper(json_extract_string(body, '$.features.customer_tier')) AS tier0
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), b AS (
  SELECT *, greatest(CASE WHEN a0 IS NULL OR isnan(a0) THEN 0.0 ELSE a0 END, 0.0) AS a,
         CASE WHEN tier0 IN ('VIP', 'NEW') THEN tier0 ELSE 'NORMAL' END AS tier
  FROM p
), t AS (
  SELECT *, least(1.0, a / 5000) AS s,
         CASE WHEN a < 50 THEN least(0.35 * 1.2, 0.9) WHEN a > 1000 THEN greatest(0.35 * 0.7, 0.1) ELSE 0.35 END
           * CASE tier WHEN 'VIP' THEN 1.3 WHEN 'NEW' THEN 0.8 ELSE 1.0 END AS lo0,
         CASE WHEN a < 50 THEN least(0.65 * 1.2, 0.95) WHEN a > 1000 THEN greatest(0.65 * 0.7, 0.3) ELSE 0.65 END
           * CASE tier WHEN 'VIP' THEN 1.3 WHEN 'NEW' THEN 0.8 ELSE 1.0 END AS hi0
  FROM b
), z AS (SELECT *, round(least(lo0, 0.9 * hi0), 4) AS low, round(hi0, 4) AS high FROM t),
q AS (
  SELECT txn, arg_min(s, (received_at, request_id)) AS score
  FROM z WHERE s >= low AND s < high AND txn IS NOT NULL GROUP BY 1
), v AS (
  SELECT external_transaction_id AS txn, verdict_id, upper(trim(verdict)) AS verdict, reviewer, corrected_label, decided_at
  FROM review_verdicts WHERE upper(trim(verdict)) IN ('APPROVED', 'REJECTED')
), w AS (
  SELECT txn, arg_min({'verdict': verdict, 'reviewer': reviewer, 'corrected_label': corrected_label, 'decided_at': decided_at}, (decided_at, verdict_id)) AS win
  FROM v WHERE txn IN (SELECT txn FROM q) GROUP BY 1
), j AS (
  SELECT q.txn, q.score, w.win.verdict AS verdict, w.win.reviewer AS reviewer, w.win.decided_at AS decided_at,
         w.win.corrected_label AS label
  FROM q LEFT JOIN w USING (txn)
), f AS (
  SELECT txn, COALESCE(verdict, 'PENDING') AS status, reviewer, decided_at,
         CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS original_label,
         CASE WHEN verdict IS NULL THEN NULL
              ELSE CAST(COALESCE(label, CASE WHEN verdict = 'REJECTED' THEN 1 ELSE 0 END) AS INTEGER) END AS corrected_label
  FROM j
)
, fb AS (
SELECT txn AS external_transaction_id, status, reviewer, CAST(decided_at AS TIMESTAMPTZ) AS decided_at,
       CAST(original_label AS INTEGER) AS original_label, corrected_label,
       COALESCE(original_label = 1 AND corrected_label = 0, false) AS is_false_positive,
       COALESCE(original_label = 0 AND corrected_label = 1, false) AS is_false_negative
FROM f
), d AS (SELECT * FROM fb WHERE status IN ('APPROVED', 'REJECTED')),
a AS (SELECT max(decided_at) AS as_of FROM d),
recent AS (SELECT d.* FROM d, a WHERE d.decided_at > a.as_of - INTERVAL 7 DAYS AND d.decided_at <= a.as_of),
c AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_false_positive) AS fp,
             COUNT(*) FILTER (WHERE is_false_negative) AS fn FROM recent)
SELECT CAST(n AS BIGINT) AS n, CAST(fp AS BIGINT) AS fp_count, CAST(fn AS BIGINT) AS fn_count,
       round(CASE WHEN n > 0 THEN fp / n ELSE 0.0 END, 4) AS fp_rate,
       round(CASE WHEN n > 0 THEN fn / n ELSE 0.0 END, 4) AS fn_rate,
       CASE WHEN n > 0 THEN fp / n ELSE 0.0 END > 0.10 AS fp_alert,
       CASE WHEN n > 0 THEN fn / n ELSE 0.0 END > 0.20 AS fn_alert
FROM c
