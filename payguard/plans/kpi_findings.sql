-- Coded findings per payment period: top and bottom type, growing types, fraud, loss, satisfaction and churn.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), bt AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, transaction_type,
         COUNT(amount) AS total_count, SUM(amount * p.fee_rate) AS revenue,
         COUNT(*) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL) AS fc,
         COALESCE(SUM(amount) FILTER (WHERE isFraud = 1), 0) AS fa
  FROM pay LEFT JOIN wallet_products p USING (transaction_type) GROUP BY 1, 2, 3
), per AS (
  SELECT year, month, year * 12 + month AS p, SUM(fc) AS fc, SUM(total_count) AS tc, SUM(fa) AS fa FROM bt GROUP BY 1, 2
), t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c
  FROM support_tickets
), s AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         AVG(CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END) AS csat,
         COUNT(*) FILTER (WHERE CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END <= 2) / COUNT(*) AS churn
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT per.*, s.csat, s.churn, CASE WHEN tc = 0 THEN 0.0 ELSE fc / tc END AS rate,
         lag(fa) OVER (ORDER BY p) AS prev_fa
  FROM per LEFT JOIN s USING (year, month)
), g AS (
  SELECT *, lag(total_count) OVER (PARTITION BY transaction_type ORDER BY year * 12 + month) AS prev_tc FROM bt
), f AS (
  SELECT year, month, 'top_type' AS code, arg_min(transaction_type, (-revenue, transaction_type)) AS subject,
         max(revenue) AS value FROM bt GROUP BY 1, 2
  UNION ALL
  SELECT year, month, 'bottom_type', arg_min(transaction_type, (revenue, transaction_type)), min(revenue) FROM bt GROUP BY 1, 2
  UNION ALL
  SELECT year, month, 'count_growth', transaction_type, total_count / prev_tc - 1 FROM g
  WHERE prev_tc > 0 AND total_count / prev_tc - 1 > 0.10
  UNION ALL SELECT year, month, 'fraud_high', NULL, rate FROM h WHERE rate > 0.03
  UNION ALL SELECT year, month, 'loss_growth', NULL, fa / prev_fa - 1 FROM h WHERE prev_fa > 0 AND fa / prev_fa - 1 > 0.10
  UNION ALL SELECT year, month, 'csat_low', NULL, csat FROM h WHERE csat < 3.5
  UNION ALL SELECT year, month, 'csat_high', NULL, csat FROM h WHERE csat >= 4.5
  UNION ALL SELECT year, month, 'churn_high', NULL, churn FROM h WHERE churn > 0.05
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, code, subject, CAST(value AS DOUBLE) AS value FROM f
