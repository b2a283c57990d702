-- ROC-AUC (ties count one half) and average precision per batch request over labelled rows.
WITH p AS (
  SELECT batch_id,
         TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         COALESCE(json_extract_string(body, '$.is_fraud_truth'), json_extract_string(body, '$.isFraud'),
                  json_extract_string(body, '$.truth_label'), json_extract_string(body, '$.label'),
                  json_extract_string(body, '$.target')) AS t
  FROM ingest_requests WHERE channel = 'batch' AND json_valid(body) AND json_type(body) = 'OBJECT'
), l AS (
  SELECT batch_id, least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS s,
         COALESCE(TRY_CAST(t AS INTEGER), CAST(trunc(TRY_CAST(t AS DOUBLE)) AS INTEGER), 0) AS y
  FROM p WHERE t IS NOT NULL
), pairs AS (
  SELECT pp.batch_id, SUM(CASE WHEN pp.s > nn.s THEN 1.0 WHEN pp.s = nn.s THEN 0.5 ELSE 0.0 END) AS wins
  FROM l pp JOIN l nn ON pp.batch_id IS NOT DISTINCT FROM nn.batch_id AND pp.y = 1 AND nn.y <> 1 GROUP BY 1
), ap AS (
  SELECT batch_id, SUM(CASE WHEN pos > 0 THEN (pos / n_pos) * (tp / (tp + fp)) ELSE 0 END) AS ap
  FROM (
    SELECT d.batch_id, d.s, d.pos, t.n_pos,
           (SELECT COUNT(*) FROM l x WHERE x.batch_id IS NOT DISTINCT FROM d.batch_id AND x.s >= d.s AND x.y = 1) AS tp,
           (SELECT COUNT(*) FROM l x WHERE x.batch_id IS NOT DISTINCT FROM d.batch_id AND x.s >= d.s AND x.y <> 1) AS fp
    FROM (SELECT batch_id, s, COUNT(*) FILTER (WHERE y = 1) AS pos FROM l GROUP BY 1, 2) d
    JOIN (SELECT batch_id AS tb, COUNT(*) FILTER (WHERE y = 1) AS n_pos FROM l GROUP BY 1) t ON t.tb IS NOT DISTINCT FROM d.batch_id
  ) GROUP BY 1
), sizes AS (
  SELECT batch_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE y = 1) AS n_pos, COUNT(*) FILTER (WHERE y <> 1) AS n_neg
  FROM l GROUP BY 1
)
SELECT sizes.batch_id, CAST(sizes.total AS BIGINT) AS n_rows,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN 0.5 ELSE COALESCE(pairs.wins, 0) / (n_pos * n_neg) END AS roc_auc,
       CASE WHEN n_pos = 0 THEN 0.0 ELSE COALESCE(ap.ap, 0.0) END AS pr_auc
FROM sizes LEFT JOIN pairs ON pairs.batch_id IS NOT DISTINCT FROM sizes.batch_id
LEFT JOIN ap ON ap.batch_id IS NOT DISTINCT FROM sizes.batch_id
