-- Fallback probability, prediction, confidence and truth for every batch-request row.
WITH p AS (
  SELECT request_id, batch_id,
         COALESCE(TRY_CAST(json_extract_string(body, '$.input_index') AS BIGINT),
                  CAST(trunc(TRY_CAST(json_extract_string(body, '$.input_index') AS DOUBLE)) AS BIGINT)) AS input_index,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), s AS (
  SELECT *, least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS prob FROM p
)
SELECT request_id, batch_id, input_index, prob AS fraud_probability, prob >= 0.5 AS is_fraud_prediction,
       greatest(prob, 1 - prob) AS confidence, 1 - greatest(prob, 1 - prob) AS uncertainty,
       CASE WHEN t IS NULL THEN NULL
            ELSE COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) END AS truth
FROM s
