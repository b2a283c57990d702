-- Confusion counts and rates per batch request at threshold 0.5.
WITH p AS (
  SELECT batch_id,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), s AS (
  SELECT batch_id,
         least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) >= 0.5 AS pred,
         CASE WHEN t IS NULL THEN NULL
              ELSE COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) END AS y
  FROM p
), c AS (
  SELECT batch_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE pred) AS pf, COUNT(*) FILTER (WHERE NOT pred) AS pl,
         COUNT(*) FILTER (WHERE y IS NULL) AS miss,
         COUNT(*) FILTER (WHERE pred AND y = 1) AS tp, COUNT(*) FILTER (WHERE NOT pred AND y = 0) AS tn,
         COUNT(*) FILTER (WHERE pred AND y = 0) AS fp, COUNT(*) FILTER (WHERE NOT pred AND y = 1) AS fn
  FROM s GROUP BY 1
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM c
)
SELECT batch_id, CAST(n AS BIGINT) AS n_rows, CAST(pf AS BIGINT) AS predicted_fraud, CAST(pl AS BIGINT) AS predicted_legit,
       CASE WHEN miss = 0 THEN CAST(tp AS BIGINT) END AS tp, CASE WHEN miss = 0 THEN CAST(tn AS BIGINT) END AS tn,
       CASE WHEN miss = 0 THEN CAST(fp AS BIGINT) END AS fp, CASE WHEN miss = 0 THEN CAST(fn AS BIGINT) END AS fn,
       CASE WHEN miss = 0 THEN pr END AS precision, CASE WHEN miss = 0 THEN rc END AS recall,
       CASE WHEN miss = 0 THEN (CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) END AS f1,
       CASE WHEN miss = 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN miss = 0 THEN (CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END) END AS fpr,
       CASE WHEN miss = 0 THEN (CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END) END AS fnr,
       CASE WHEN miss = 0 THEN CAST(fn * 3055250 + fp * 200000 AS DOUBLE) END AS error_cost
FROM m
