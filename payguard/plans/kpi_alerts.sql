-- Warning and error alerts per payment period on changes, NPL, fraud, churn and revenue against target.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), pm AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         COALESCE(SUM(amount), 0) AS total_amount, SUM(amount * p.fee_rate) AS revenue,
         COUNT(*) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL) AS fc, COUNT(amount) AS tc
  FROM pay LEFT JOIN wallet_products p USING (transaction_type) GROUP BY 1, 2
), snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
crow AS (
  SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment,
         COALESCE(region, 'Unknown') AS region, borrower_id, days_past_due,
         COALESCE(outstanding_balance, 0.6 * credit_limit) AS balance
  FROM snaps
), cm AS (
  SELECT year, month, segment, region, COUNT(DISTINCT borrower_id) AS users,
         CASE WHEN COALESCE(SUM(balance), 0) = 0 THEN 0.0
              ELSE 100.0 * COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) / SUM(balance) END AS npl
  FROM crow GROUP BY 1, 2, 3, 4
), c AS (SELECT year, month, AVG(npl) AS npl_rate, CAST(SUM(users) AS BIGINT) AS users FROM cm GROUP BY 1, 2),
t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS cs
  FROM support_tickets
), s AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         AVG(CASE WHEN cs IS NULL OR isnan(cs) THEN 3.5 ELSE cs END) AS csat_score,
         COUNT(*) FILTER (WHERE CASE WHEN cs IS NULL OR isnan(cs) THEN 3.5 ELSE cs END <= 2) / COUNT(*) AS churn_rate
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT pm.year, pm.month, total_amount, revenue, CASE WHEN tc = 0 THEN 0.0 ELSE fc / tc END AS fraud_rate,
         c.npl_rate, c.users, s.csat_score, s.churn_rate, pm.year * 12 + pm.month AS p
  FROM pm LEFT JOIN c USING (year, month) LEFT JOIN s USING (year, month)
), w AS (SELECT * FROM h),
x AS (
  SELECT *, lag(total_amount) OVER (ORDER BY p) AS pa, lag(revenue) OVER (ORDER BY p) AS pr,
         last_value(npl_rate IGNORE NULLS) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           - first_value(npl_rate IGNORE NULLS) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dn
  FROM w
), tg AS (
  SELECT CAST(target_year AS INTEGER) AS year, arg_max(target_value, updated_at) AS rt
  FROM kpi_targets WHERE domain = 'REVENUE' AND kpi_name = 'total_revenue' GROUP BY 1
), y AS (
  SELECT x.*, tg.rt,
         CASE WHEN pa IS NULL OR pa = 0 THEN NULL ELSE 100.0 * (total_amount - pa) / pa END AS ac,
         CASE WHEN pr IS NULL OR pr = 0 THEN NULL ELSE 100.0 * (revenue - pr) / pr END AS rc
  FROM x LEFT JOIN tg USING (year)
), r AS (
  SELECT year, month, 'amount_change' AS kpi, CASE WHEN ac < -20 THEN 'error' WHEN ac < -10 THEN 'warning' END AS level, ac AS value FROM y
  UNION ALL SELECT year, month, 'revenue_change', CASE WHEN rc < -20 THEN 'error' WHEN rc < -10 THEN 'warning' END, rc FROM y
  UNION ALL SELECT year, month, 'npl', CASE WHEN npl_rate > 5 THEN 'error' WHEN npl_rate > 3 THEN 'warning' END, npl_rate FROM y
  UNION ALL SELECT year, month, 'fraud_rate', CASE WHEN fraud_rate > 0.02 THEN 'error' WHEN fraud_rate > 0.01 THEN 'warning' END, fraud_rate FROM y
  UNION ALL SELECT year, month, 'churn', CASE WHEN churn_rate > 0.10 THEN 'error' WHEN churn_rate > 0.05 THEN 'warning' END, churn_rate FROM y
  UNION ALL SELECT year, month, 'revenue_target', CASE WHEN revenue < 0.8 * rt / 12 THEN 'warning' END, revenue FROM y
)
SELECT year, month, kpi, level, CAST(value AS DOUBLE) AS value FROM r WHERE level IS NOT NULL
