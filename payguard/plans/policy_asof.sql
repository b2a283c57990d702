-- Policy in force at each parsed ingest event's arrival, rebuilt from accepted changes.
WITH acc AS (
  SELECT * FROM policy_changes WHERE fraud_threshold IS NULL OR (fraud_threshold > 0 AND fraud_threshold < 1)
), st AS (
  SELECT change_id, changed_at,
         last_value(fraud_threshold IGNORE NULLS) OVER w AS thr,
         last_value(block_transaction IGNORE NULLS) OVER w AS bt,
         last_value(ban_user IGNORE NULLS) OVER w AS bu,
         last_value(block_card_fingerprint IGNORE NULLS) OVER w AS bc,
         last_value(manual_review IGNORE NULLS) OVER w AS mr,
         last_value(send_email_alert IGNORE NULLS) OVER w AS se,
         last_value(is_active IGNORE NULLS) OVER w AS act
  FROM acc WINDOW w AS (ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ev AS (
  SELECT request_id, received_at FROM ingest_requests
  WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), j AS (
  SELECT ev.request_id, st.*, (st.change_id IS NULL OR st.act = false) AS dflt
  FROM ev ASOF LEFT JOIN st ON ev.received_at >= st.changed_at
)
SELECT request_id, change_id AS policy_change_id,
       CASE WHEN dflt THEN 0.5 ELSE COALESCE(thr, 0.5) END AS fraud_threshold,
       CASE WHEN dflt THEN true ELSE COALESCE(bt, true) END AS block_transaction,
       CASE WHEN dflt THEN false ELSE COALESCE(bu, false) END AS ban_user,
       CASE WHEN dflt THEN true ELSE COALESCE(bc, true) END AS block_card_fingerprint,
       CASE WHEN dflt THEN true ELSE COALESCE(mr, true) END AS manual_review,
       CASE WHEN dflt THEN false ELSE COALESCE(se, false) END AS send_email_alert
FROM j
