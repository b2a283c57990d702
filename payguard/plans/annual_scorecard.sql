-- Yearly revenue, fraud and service KPIs next to their latest targets.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d,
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
  SELECT m.*, m.total_amount * p.fee_rate AS revenue,
         CASE WHEN total_count = 0 THEN 0.0 ELSE fraud_count / total_count END AS fraud_rate
  FROM mart m LEFT JOIN wallet_products p USING (transaction_type)
), periods AS (SELECT DISTINCT year, month FROM rows),
t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c,
         TRY_CAST(trim(regexp_replace(Customer_Loyalty_Score, '[$%,]', '', 'g')) AS DOUBLE) AS l
  FROM support_tickets
), tr AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END AS csat,
         CASE WHEN l IS NULL OR isnan(l) THEN NULL ELSE (l - 5) * 20 END AS nps
  FROM t WHERE d IS NOT NULL
), support AS (
  SELECT year, month, AVG(csat) AS csat_score, AVG(nps) AS nps_score,
         COUNT(*) FILTER (WHERE csat <= 2) / COUNT(*) AS churn_rate
  FROM tr JOIN periods USING (year, month) GROUP BY 1, 2
), tg AS (
  SELECT target_year AS year, domain, kpi_name, arg_max(target_value, updated_at) AS v
  FROM kpi_targets GROUP BY 1, 2, 3
), y AS (
  SELECT year, SUM(revenue) AS revenue, SUM(fraud_amount) AS fraud_amount, AVG(fraud_rate) AS mean_fraud_rate
  FROM rows GROUP BY 1
), s AS (SELECT year, AVG(csat_score) AS csat, AVG(nps_score) AS nps, AVG(churn_rate) AS churn FROM support GROUP BY 1)
SELECT y.year, revenue, fraud_amount, mean_fraud_rate, csat, nps, churn,
       (SELECT v FROM tg WHERE tg.year = y.year AND domain = 'REVENUE' AND kpi_name = 'total_revenue') AS revenue_target,
       (SELECT v FROM tg WHERE tg.year = y.year AND domain = 'SERVICE' AND kpi_name = 'csat_target') AS csat_target,
       (SELECT v FROM tg WHERE tg.year = y.year AND domain = 'RISK' AND kpi_name = 'fraud_rate') AS fraud_rate_target
FROM y LEFT JOIN s USING (year)
