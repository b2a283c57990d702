-- ROC and precision-recall points at every distinct fallback score of labelled batch rows.
WITH p AS (
  SELECT TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), l AS (
  SELECT least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS s,
         COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) AS y
  FROM p WHERE t IS NOT NULL
), c AS (
  SELECT d.s AS score, COUNT(*) FILTER (WHERE l.s >= d.s AND l.y = 1) AS tp,
         COUNT(*) FILTER (WHERE l.s >= d.s AND l.y <> 1) AS fp,
         COUNT(*) FILTER (WHERE l.s < d.s AND l.y = 1) AS fn, COUNT(*) FILTER (WHERE l.s < d.s AND l.y <> 1) AS tn
  FROM (SELECT DISTINCT s FROM l) d, l GROUP BY d.s
)
SELECT score, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
FROM c
