-- Payment totals and pooled fraud rate per period and payer region.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud,
         DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d,
         CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 AS bucket
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), mart AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, transaction_type,
         CASE WHEN bucket < 35 THEN 'North' WHEN bucket < 50 THEN 'Central' ELSE 'South' END AS region,
         COUNT(amount) AS total_count, COALESCE(SUM(amount), 0) AS total_amount,
         COUNT(*) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL) AS fraud_count,
         COALESCE(SUM(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
  FROM pay GROUP BY 1, 2, 3, 4
)
SELECT year, month, region, CAST(SUM(total_count) AS BIGINT) AS total_count, SUM(total_amount) AS total_amount,
       SUM(total_amount * p.fee_rate) AS revenue_estimated, CAST(SUM(fraud_count) AS BIGINT) AS fraud_count,
       SUM(fraud_amount) AS fraud_amount,
       CASE WHEN SUM(total_count) = 0 THEN 0.0 ELSE SUM(fraud_count) / SUM(total_count) END AS fraud_rate
FROM mart m LEFT JOIN wallet_products p USING (transaction_type)
GROUP BY 1, 2, 3
