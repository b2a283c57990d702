-- Allow, review or block per parsed ingest event from fallback score, policy in force and starting-list hits.
WITH acc AS (
  SELECT * FROM policy_changes WHERE fraud_threshold IS NULL OR (fraud_threshold > 0 AND fraud_threshold < 1)
), st AS (
  SELECT change_id, changed_at,
         last_value(fraud_threshold IGNORE NULLS) OVER w AS thr, last_value(block_transaction IGNORE NULLS) OVER w AS bt,
         last_value(manual_review IGNORE NULLS) OVER w AS mr, last_value(send_email_alert IGNORE NULLS) OVER w AS se,
         last_value(is_active IGNORE NULLS) OVER w AS act
  FROM acc WINDOW w AS (ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), latest AS (
  SELECT block_type, block_value, arg_max(is_active, (updated_at, entry_id)) AS active
  FROM blocklist_seed WHERE block_type IN ('user_id', 'card_fingerprint') GROUP BY 1, 2
), act AS (SELECT block_type, block_value FROM latest WHERE active AND block_value IS NOT NULL AND block_value <> ''),
ev AS (
  SELECT request_id, received_at, NULLIF(json_extract_string(body, '$.external_user_id'), '') AS u,
         NULLIF(json_extract_string(body, '$.card_fingerprint'), '') AS c,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), j AS (
  SELECT ev.request_id, least(1.0, greatest(CASE WHEN ev.a IS NULL OR isnan(ev.a) THEN 0.0 ELSE ev.a END, 0.0) / 5000) AS score,
         COALESCE(ev.u IN (SELECT block_value FROM act WHERE block_type = 'user_id'), false) AS uh,
         COALESCE(ev.c IN (SELECT block_value FROM act WHERE block_type = 'card_fingerprint'), false) AS ch,
         (st.change_id IS NULL OR st.act = false) AS dflt, st.thr, st.bt, st.mr, st.se
  FROM ev ASOF LEFT JOIN st ON ev.received_at >= st.changed_at
), p AS (
  SELECT request_id, score, uh, ch, uh OR ch AS hit,
         CASE WHEN dflt THEN 0.5 ELSE COALESCE(thr, 0.5) END AS thr,
         CASE WHEN dflt THEN true ELSE COALESCE(bt, true) END AS bt,
         CASE WHEN dflt THEN true ELSE COALESCE(mr, true) END AS mr,
         CASE WHEN dflt THEN false ELSE COALESCE(se, false) END AS se
  FROM j
), d AS (
  SELECT *, CASE WHEN hit THEN 'block' WHEN score < thr THEN 'allow' WHEN bt THEN 'block' WHEN mr THEN 'review'
                 ELSE 'allow' END AS decision
  FROM p
), a AS (SELECT *, hit OR (score >= thr AND (decision IN ('block', 'review') OR se)) AS alert FROM d)
SELECT request_id, score AS fraud_score, decision, score >= thr AS is_fraud_prediction, alert,
       CASE WHEN alert AND decision = 'block' THEN 'high' WHEN alert THEN 'medium' END AS alert_severity,
       CASE WHEN hit THEN list_filter(['blocklisted_user', 'blocklisted_card'], lambda x, i: (i = 1 AND uh) OR (i = 2 AND ch))
            WHEN score >= thr THEN ['score_at_or_above_threshold'] ELSE ['score_below_threshold'] END AS reasons
FROM a
