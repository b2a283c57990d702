-- Monthly ARPU, lifetime value, acquisition cost and their ratio per payment period.
WITH pay AS (
  SELECT type AS transaction_type, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), rev AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, SUM(amount * p.fee_rate) AS revenue
  FROM pay LEFT JOIN wallet_products p USING (transaction_type) GROUP BY 1, 2
), snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
cu AS (
  SELECT year, month, CAST(SUM(u) AS BIGINT) AS users FROM (
    SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
           CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
                WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
                WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
                WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
                ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS seg,
           COALESCE(region, 'Unknown') AS reg, COUNT(DISTINCT borrower_id) AS u
    FROM snaps GROUP BY 1, 2, 3, 4) GROUP BY 1, 2
), t AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(trim(regexp_replace(Customer_Satisfaction_Rating, '[$%,]', '', 'g')) AS DOUBLE) AS c
  FROM support_tickets
), s AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         COUNT(*) FILTER (WHERE CASE WHEN c IS NULL OR isnan(c) THEN 3.5 ELSE c END <= 2) / COUNT(*) AS churn
  FROM t WHERE d IS NOT NULL GROUP BY 1, 2
), raw AS (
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
  FROM raw WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (year, month) FROM rev) GROUP BY 1, 2, 3
), sc AS (SELECT CASE WHEN AVG(avg_conversion) > 1 THEN 100.0 ELSE 1.0 END AS div FROM g),
f AS (
  SELECT year, month, SUM(COALESCE(avg_cac * total_impressions * (avg_conversion / div), 0.0)) AS spend,
         CAST(floor(SUM(COALESCE(total_impressions, 0) * COALESCE(avg_conversion / div, 0.0))) AS BIGINT) AS signups
  FROM g, sc GROUP BY 1, 2
), j AS (
  SELECT rev.year, rev.month, revenue, users, churn, CASE WHEN signups = 0 THEN NULL ELSE spend / signups END AS cac
  FROM rev LEFT JOIN cu USING (year, month) LEFT JOIN s USING (year, month) LEFT JOIN f USING (year, month)
), k AS (
  SELECT *, CASE WHEN users IS NULL OR users = 0 THEN NULL ELSE revenue / users END AS arpu FROM j
), l AS (SELECT *, CASE WHEN churn IS NULL OR churn = 0 THEN NULL ELSE arpu * 12 / churn END AS ltv FROM k),
m AS (SELECT *, CASE WHEN cac IS NULL OR cac = 0 THEN NULL ELSE ltv / cac END AS ltv_cac FROM l)
SELECT year, month, revenue, users, arpu, churn, ltv, cac, ltv_cac,
       CASE WHEN ltv_cac >= 3 THEN 'efficient' WHEN ltv_cac >= 1 THEN 'fair' WHEN ltv_cac IS NOT NULL THEN 'loss' END AS band
FROM m
