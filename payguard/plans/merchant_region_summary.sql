-- Account-profile totals per period and payer region.
WITH pay AS (
  SELECT nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), acct AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameOrig,
         COUNT(DISTINCT d) AS days, SUM(amount) AS amt
  FROM pay GROUP BY 1, 2, 3
), v AS (SELECT *, amt * 30 / days AS monthly_volume FROM acct),
r AS (
  SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY year, month) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY year, month ORDER BY monthly_volume) END AS anomaly_score,
         monthly_volume * CASE WHEN starts_with(nameOrig, 'M') THEN 0.15 ELSE 0.02 END AS rev,
         CASE WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 35 THEN 'North'
              WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 50 THEN 'Central' ELSE 'South' END AS region
  FROM v
)
SELECT year, month, region, CAST(COUNT(*) AS BIGINT) AS account_rows, SUM(monthly_volume) AS monthly_volume,
       SUM(rev) AS est_monthly_revenue, SUM(rev * 0.1) AS est_tax_collectable, AVG(anomaly_score) AS mean_anomaly,
       CAST(COUNT(*) FILTER (WHERE NOT starts_with(nameOrig, 'M') AND monthly_volume > 100000000) AS BIGINT) AS suspected
FROM r GROUP BY 1, 2, 3
