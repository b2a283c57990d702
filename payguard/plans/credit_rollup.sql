-- Monthly credit mart per period, canonical segment and region.
WITH snaps AS (
  SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots
), rows AS (
  SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment,
         COALESCE(region, 'Unknown') AS region, borrower_id, credit_limit, interest_rate,
         default_probability, days_past_due,
         COALESCE(outstanding_balance, 0.6 * credit_limit) AS balance
  FROM snaps
)
SELECT year, month, segment, region,
       CAST(COUNT(DISTINCT borrower_id) AS BIGINT) AS total_users,
       AVG(credit_limit) AS credit_limit, AVG(interest_rate) AS interest_rate,
       AVG(default_probability) AS default_probability,
       COALESCE(SUM(balance), 0) AS total_outstanding,
       COALESCE(SUM(balance) FILTER (WHERE days_past_due > 30), 0) AS overdue_30d_amount,
       COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) AS overdue_90d_amount,
       CASE WHEN COALESCE(SUM(balance), 0) = 0 THEN 0.0
            ELSE 100.0 * COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) / SUM(balance) END AS npl_rate,
       COALESCE(SUM(balance * interest_rate / 1200), 0) AS revenue_interest
FROM rows GROUP BY 1, 2, 3, 4
