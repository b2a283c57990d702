-- Monthly profile per paying account with percent-rank anomaly score.
WITH pay AS (
  SELECT nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), acct AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameOrig,
         COUNT(*) AS txn_count, COUNT(DISTINCT d) AS days, SUM(amount) AS amt
  FROM pay GROUP BY 1, 2, 3
), v AS (
  SELECT *, amt / days AS daily_txn_amount, amt * 30 / days AS monthly_volume FROM acct
), r AS (
  SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY year, month) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY year, month ORDER BY monthly_volume) END AS anomaly_score
  FROM v
)
SELECT year, month, nameOrig AS account_id,
       CASE WHEN starts_with(nameOrig, 'M') THEN 'merchant' ELSE 'personal' END AS account_type,
       CASE WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 35 THEN 'North'
            WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 50 THEN 'Central' ELSE 'South' END AS region,
       CAST(txn_count AS BIGINT) AS txn_count, CAST(floor(txn_count / days) AS BIGINT) AS daily_txn_count,
       daily_txn_amount, monthly_volume, anomaly_score,
       CASE WHEN anomaly_score > 0.75 THEN 'HIGH' WHEN anomaly_score > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       (NOT starts_with(nameOrig, 'M')) AND monthly_volume > 100000000 AS is_suspected_merchant,
       monthly_volume * CASE WHEN starts_with(nameOrig, 'M') THEN 0.15 ELSE 0.02 END AS est_monthly_revenue,
       monthly_volume * CASE WHEN starts_with(nameOrig, 'M') THEN 0.15 ELSE 0.02 END * 0.1 AS est_tax_collectable
FROM r
