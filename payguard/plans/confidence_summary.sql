-- Confidence and calibration summary per batch request at threshold 0.5.
WITH p AS (
  SELECT batch_id,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), s AS (
  SELECT batch_id, least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS prob,
         CASE WHEN t IS NULL THEN NULL
              ELSE COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) END AS y
  FROM p
), c AS (SELECT *, greatest(prob, 1 - prob) AS conf FROM s)
SELECT batch_id, AVG(conf) AS mean_confidence, median(conf) AS median_confidence,
       AVG(CASE WHEN conf >= 0.9 THEN 1.0 ELSE 0.0 END) AS share_high,
       AVG(CASE WHEN conf <= 0.6 THEN 1.0 ELSE 0.0 END) AS share_low,
       AVG(1 - conf) AS mean_uncertainty, AVG(power(prob - y, 2)) AS brier
FROM c GROUP BY 1
