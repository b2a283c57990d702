-- The 30 misclassified labelled batch rows with the smallest request ids, with FP and FN totals.
WITH p AS (
  SELECT request_id,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), l AS (
  SELECT request_id, least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS prob,
         COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) AS truth
  FROM p WHERE t IS NOT NULL
), w AS (SELECT *, CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END AS pred FROM l),
tot AS (SELECT COUNT(*) FILTER (WHERE pred = 1 AND truth = 0) AS fp, COUNT(*) FILTER (WHERE pred = 0 AND truth = 1) AS fn FROM w)
SELECT request_id, CASE WHEN pred = 1 THEN 'FP' ELSE 'FN' END AS error, prob AS fraud_probability, truth,
       CAST(tot.fp AS BIGINT) AS fp_total, CAST(tot.fn AS BIGINT) AS fn_total
FROM (SELECT * FROM w WHERE pred <> truth ORDER BY request_id LIMIT 30), tot
