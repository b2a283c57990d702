-- Credit KPIs per period and segment with NPL band and the best and worst segment.
WITH snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
rows AS (
  SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment,
         COALESCE(region, 'Unknown') AS region, borrower_id, credit_limit, interest_rate, default_probability,
         days_past_due, COALESCE(outstanding_balance, 0.6 * credit_limit) AS balance
  FROM snaps
), mart AS (
  SELECT year, month, segment, region, COUNT(DISTINCT borrower_id) AS total_users, AVG(credit_limit) AS credit_limit,
         AVG(interest_rate) AS interest_rate, AVG(default_probability) AS default_probability,
         COALESCE(SUM(balance), 0) AS total_outstanding,
         COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) AS overdue_90d_amount,
         CASE WHEN COALESCE(SUM(balance), 0) = 0 THEN 0.0
              ELSE 100.0 * COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) / SUM(balance) END AS npl_rate,
         COALESCE(SUM(balance * interest_rate / 1200), 0) AS revenue_interest
  FROM rows GROUP BY 1, 2, 3, 4
), seg AS (
  SELECT year, month, segment, CAST(SUM(total_users) AS BIGINT) AS total_users,
         SUM(total_outstanding) AS total_outstanding, SUM(overdue_90d_amount) AS overdue_90d_amount,
         SUM(revenue_interest) AS revenue_interest, AVG(credit_limit) AS credit_limit,
         AVG(interest_rate) AS interest_rate, AVG(npl_rate) AS npl_rate, AVG(default_probability) AS default_probability
  FROM mart GROUP BY 1, 2, 3
), ends AS (
  SELECT year, month, arg_min(segment, (npl_rate, segment)) AS best, arg_min(segment, (-npl_rate, segment)) AS worst
  FROM seg GROUP BY 1, 2
)
SELECT s.year, s.month, segment, total_users, total_outstanding, overdue_90d_amount, revenue_interest,
       credit_limit, interest_rate, npl_rate, default_probability,
       CASE WHEN npl_rate < 3 THEN 'safe' WHEN npl_rate < 5 THEN 'watch' ELSE 'high' END AS npl_band,
       segment = best AS is_best, segment = worst AS is_worst
FROM seg s JOIN ends e ON s.year = e.year AND s.month = e.month
