-- Account profiles of the latest period ranked by anomaly score, volume and id.
WITH pay AS (
  SELECT nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), acct AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameOrig,
         SUM(amount) * 30 / COUNT(DISTINCT d) AS monthly_volume
  FROM pay GROUP BY 1, 2, 3
), r AS (
  SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY year, month) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY year, month ORDER BY monthly_volume) END AS anomaly_score
  FROM acct
), latest AS (SELECT * FROM r WHERE year * 12 + month = (SELECT MAX(year * 12 + month) FROM r))
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, monthly_volume DESC, nameOrig) AS INTEGER) AS rank,
       nameOrig AS account_id, anomaly_score, monthly_volume,
       CASE WHEN anomaly_score > 0.75 THEN 'HIGH' WHEN anomaly_score > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM latest
