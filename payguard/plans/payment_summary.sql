-- Payment KPIs per period and type from the payment mart rows.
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
), rows AS (
  SELECT m.*, m.total_amount * p.fee_rate AS revenue_estimated,
         CASE WHEN total_count = 0 THEN 0.0 ELSE fraud_count / total_count END AS fraud_rate
  FROM mart m LEFT JOIN wallet_products p USING (transaction_type)
), t AS (
  SELECT year, month, transaction_type, CAST(SUM(total_count) AS BIGINT) AS total_count,
         SUM(total_amount) AS total_amount, SUM(revenue_estimated) AS revenue_estimated,
         CAST(SUM(fraud_count) AS BIGINT) AS fraud_count, SUM(fraud_amount) AS fraud_amount,
         AVG(fraud_rate) AS mean_fraud_rate, AVG(1 - fraud_rate) AS mean_avg_score
  FROM rows GROUP BY 1, 2, 3
), p AS (SELECT year, month, SUM(total_amount) AS pa FROM rows GROUP BY 1, 2)
SELECT t.year, t.month, transaction_type, total_count, total_amount, revenue_estimated, fraud_count, fraud_amount,
       mean_fraud_rate, mean_avg_score,
       CASE WHEN pa = 0 THEN 0.0 ELSE 100.0 * total_amount / pa END AS amount_share,
       CASE WHEN total_count = 0 THEN 0.0 ELSE total_amount / total_count END AS avg_order_value,
       CASE WHEN mean_fraud_rate > 0.01 THEN 'high' WHEN mean_fraud_rate > 0.005 THEN 'medium' ELSE 'low' END AS fraud_band
FROM t JOIN p USING (year, month)
