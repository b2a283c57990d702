-- Yearly health score from payment safety, revenue attainment and satisfaction attainment.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), y AS (
  SELECT CAST(year(d) AS INTEGER) AS year, SUM(amount * p.fee_rate) AS revenue,
         COALESCE(SUM(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
  FROM pay LEFT JOIN wallet_products p USING (transaction_type) GROUP BY 1
), periods AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM pay),
t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c
  FROM support_tickets
), monthly AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         AVG(CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END) AS csat_score
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), s AS (SELECT year, AVG(csat_score) AS csat FROM monthly JOIN periods USING (year, month) GROUP BY 1),
tg AS (SELECT target_year AS year, domain, kpi_name, arg_max(target_value, updated_at) AS v FROM kpi_targets GROUP BY 1, 2, 3),
b AS (
  SELECT y.year, y.revenue, y.fraud_amount, s.csat,
         (SELECT v FROM tg WHERE tg.year = y.year AND domain = 'REVENUE' AND kpi_name = 'total_revenue') AS rt,
         (SELECT v FROM tg WHERE tg.year = y.year AND domain = 'SERVICE' AND kpi_name = 'csat_target') AS ct
  FROM y LEFT JOIN s USING (year)
), parts AS (
  SELECT year, csat,
         CASE WHEN revenue IS NULL OR revenue = 0 THEN 100.0
              ELSE least(100.0, greatest(0.0, 100 - 500 * (0.05 * fraud_amount) / revenue)) END AS safety,
         CASE WHEN rt IS NULL OR rt = 0 OR revenue IS NULL THEN NULL ELSE least(100.0, 100.0 * revenue / rt) END AS revenue_attainment,
         CASE WHEN ct IS NULL OR ct = 0 OR csat IS NULL THEN NULL ELSE 100.0 * csat / ct END AS csat_attainment
  FROM b
), sc AS (
  SELECT *, (safety + COALESCE(revenue_attainment, 0) + COALESCE(csat_attainment, 0))
            / (1 + (revenue_attainment IS NOT NULL)::INT + (csat_attainment IS NOT NULL)::INT) AS score
  FROM parts
)
SELECT year, safety, revenue_attainment, csat_attainment, score,
       CASE WHEN score >= 75 THEN 'good' WHEN score >= 50 THEN 'attention' ELSE 'critical' END AS status,
       CASE WHEN safety < 60 THEN 'fraud' WHEN csat < 3.5 THEN 'service' ELSE 'growth' END AS priority
FROM sc
