-- Monthly customer-service mart from ticket rows in payment periods.
WITH periods AS (
  SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM wallet_payments
        WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT'))
), t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Time_to_Resolution, '[$%,]', '', 'g')) AS DOUBLE) AS h,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c,
         TRY_CAST(trim(regexp_replace(Customer_Loyalty_Score, '[$%,]', '', 'g')) AS DOUBLE) AS l
  FROM support_tickets
), rows AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CASE WHEN h IS NULL OR isnan(h) THEN 24.0 ELSE h END AS hours,
         CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END AS csat,
         CASE WHEN l IS NULL OR isnan(l) THEN NULL ELSE (l - 5) * 20 END AS nps
  FROM t WHERE d IS NOT NULL
)
SELECT year, month, CAST(COUNT(*) AS BIGINT) AS ticket_count, AVG(hours) AS avg_resolution_hours,
       AVG(csat) AS csat_score, AVG(nps) AS nps_score, CAST(COUNT(*) FILTER (WHERE csat <= 2) AS BIGINT) AS churn_count,
       COUNT(*) FILTER (WHERE csat <= 2) / COUNT(*) AS churn_rate
FROM rows JOIN periods USING (year, month) GROUP BY 1, 2
