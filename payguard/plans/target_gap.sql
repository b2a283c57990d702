-- Yearly targets against actuals measured from the marts, with per-KPI status and an overall rating.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), py AS (
  SELECT CAST(year(d) AS INTEGER) AS year, SUM(amount * p.fee_rate) AS total_revenue,
         CASE WHEN COUNT(amount) = 0 THEN 0.0
              ELSE COUNT(*) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL) / COUNT(amount) END AS fraud_rate
  FROM pay LEFT JOIN wallet_products p USING (transaction_type) GROUP BY 1
), periods AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM pay),
t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c
  FROM support_tickets
), sm AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         AVG(CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END) AS csat_score,
         COUNT(*) FILTER (WHERE CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END <= 2) / COUNT(*) AS churn_rate
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), sy AS (
  SELECT year, AVG(csat_score) AS csat_target, AVG(churn_rate) AS churn_rate FROM sm JOIN periods USING (year, month) GROUP BY 1
), snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
cm AS (
  SELECT CAST(year(snapshot_month) AS INTEGER) AS year,
         CASE WHEN COALESCE(SUM(COALESCE(outstanding_balance, 0.6 * credit_limit)), 0) = 0 THEN 0.0
              ELSE 100.0 * COALESCE(SUM(COALESCE(outstanding_balance, 0.6 * credit_limit)) FILTER (WHERE days_past_due > 90), 0)
                   / SUM(COALESCE(outstanding_balance, 0.6 * credit_limit)) END AS npl
  FROM snaps
  GROUP BY year(snapshot_month), month(snapshot_month),
           CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
                WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
                WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
                WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
                ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END, COALESCE(region, 'Unknown')
), cy AS (SELECT year, AVG(npl) AS npl_rate FROM cm GROUP BY 1),
raw AS (
  SELECT CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN trim(Channel_Used) IS NULL OR trim(Channel_Used) = '' THEN 'Marketing'
              ELSE array_to_string(list_transform(string_split(lower(trim(Channel_Used)), ' '),
                                                  lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS channel,
         TRY_CAST(trim(regexp_replace(Acquisition_Cost, '[$%,]', '', 'g')) AS DOUBLE) AS cac,
         TRY_CAST(trim(regexp_replace(Conversion_Rate, '[$%,]', '', 'g')) AS DOUBLE) AS conv,
         TRY_CAST(trim(regexp_replace(Impressions, '[$%,]', '', 'g')) AS DOUBLE) AS impr
  FROM campaign_rows
), g AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, channel,
         AVG(CASE WHEN isnan(cac) THEN NULL ELSE cac END) AS avg_cac,
         AVG(CASE WHEN isnan(conv) THEN NULL ELSE conv END) AS avg_conversion,
         SUM(CAST(trunc(CASE WHEN isnan(impr) THEN NULL ELSE impr END) AS BIGINT)) AS total_impressions
  FROM raw WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (year, month) FROM periods) GROUP BY 1, 2, 3
), sc AS (SELECT CASE WHEN AVG(avg_conversion) > 1 THEN 100.0 ELSE 1.0 END AS div FROM g),
f AS (
  SELECT year, month, SUM(COALESCE(avg_cac * total_impressions * (avg_conversion / div), 0.0)) AS spend,
         CAST(floor(SUM(COALESCE(total_impressions, 0) * COALESCE(avg_conversion / div, 0.0))) AS BIGINT) AS signups
  FROM g, sc GROUP BY 1, 2
), fy AS (SELECT year, CASE WHEN SUM(signups) = 0 THEN NULL ELSE SUM(spend) / SUM(signups) END AS cac FROM f GROUP BY 1),
act AS (
  SELECT year, 'total_revenue' AS kpi_name, total_revenue AS actual FROM py
  UNION ALL SELECT year, 'fraud_rate', fraud_rate FROM py
  UNION ALL SELECT year, 'csat_target', csat_target FROM sy UNION ALL SELECT year, 'churn_rate', churn_rate FROM sy
  UNION ALL SELECT year, 'npl_rate', npl_rate FROM cy UNION ALL SELECT year, 'cac', cac FROM fy
), tg AS (
  SELECT CAST(target_year AS INTEGER) AS year, domain, kpi_name, arg_max(target_value, updated_at) AS target
  FROM kpi_targets GROUP BY 1, 2, 3
), j AS (
  SELECT tg.year, domain, tg.kpi_name, target, COALESCE(act.actual, 0.0) AS actual,
         tg.kpi_name IN ('fraud_rate', 'churn_rate', 'npl_rate', 'cac') AS lower
  FROM tg LEFT JOIN act ON act.year = tg.year AND act.kpi_name = tg.kpi_name
), k AS (
  SELECT *, CASE WHEN lower THEN target - actual ELSE actual - target END AS gap FROM j
), l AS (
  SELECT *, CASE WHEN target = 0 THEN 0.0 ELSE 100.0 * gap / target END AS gap_pct FROM k
), m AS (
  SELECT *, CASE WHEN lower THEN (CASE WHEN gap > 0 THEN 'good' WHEN gap > -0.01 THEN 'warning' ELSE 'danger' END)
                 ELSE (CASE WHEN gap >= 0 THEN 'good' WHEN gap_pct > -10 THEN 'warning' ELSE 'danger' END) END AS status
  FROM l
), o AS (SELECT year, COUNT(*) FILTER (WHERE status = 'good') / COUNT(*) AS share FROM m GROUP BY 1)
SELECT m.year, domain, kpi_name, target, actual, gap, gap_pct, status,
       CASE WHEN share = 1 THEN 'excellent' WHEN share >= 0.75 THEN 'good' WHEN share >= 0.5 THEN 'warning' ELSE 'danger' END AS overall
FROM m JOIN o USING (year)
