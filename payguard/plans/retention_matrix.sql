-- Cohort retention from monthly churn of the support mart (credit users as a fallback divisor).
WITH periods AS (
  SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM wallet_payments
        WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT'))
), t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c
  FROM support_tickets
), s AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END <= 2) AS churn_count,
         COUNT(*) FILTER (WHERE CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END <= 2) / COUNT(*) AS churn_rate
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
cu AS (
  SELECT year, month, SUM(u) AS users FROM (
    SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
           CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
                WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
                WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
                WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
                ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS seg,
           COALESCE(region, 'Unknown') AS reg, COUNT(DISTINCT borrower_id) AS u
    FROM snaps GROUP BY 1, 2, 3, 4) GROUP BY 1, 2
), ch AS (
  SELECT s.year, s.month, s.year * 12 + s.month AS p,
         CASE WHEN churn_rate IS NULL OR churn_rate <= 0
              THEN CASE WHEN churn_count > 0 AND users > 0 THEN churn_count / users END ELSE churn_rate END AS churn
  FROM s JOIN periods USING (year, month) LEFT JOIN cu USING (year, month)
), k AS (SELECT * FROM ch WHERE churn IS NOT NULL)
SELECT i.year AS cohort_year, i.month AS cohort_month, j.year, j.month,
       CASE WHEN j.p = i.p THEN 100.0 WHEN j.p < i.p THEN 0.0
            ELSE 100.0 * (SELECT product(1 - x.churn) FROM k x WHERE x.p > i.p AND x.p <= j.p) END AS value
FROM k i, k j
