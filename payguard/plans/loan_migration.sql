-- Moves of loans between overdue bands from one month to the next.
WITH snaps AS (
  SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots
), rows AS (
  SELECT loan_id, CAST(date_trunc('month', snapshot_month) AS DATE) AS m,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment,
         CASE WHEN days_past_due > 90 THEN 'overdue_90' WHEN days_past_due > 30 THEN 'overdue_30' ELSE 'current' END AS band,
         COALESCE(outstanding_balance, 0.6 * credit_limit) AS balance
  FROM snaps
), moves AS (
  SELECT CAST(year(a.m) AS INTEGER) AS year, CAST(month(a.m) AS INTEGER) AS month, a.segment, a.band AS from_band,
         COALESCE(b.band, 'closed') AS to_band, COUNT(*) AS loans, COALESCE(SUM(a.balance), 0) AS balance
  FROM rows a LEFT JOIN rows b ON b.loan_id = a.loan_id AND b.m = a.m + INTERVAL 1 MONTH
  WHERE a.m < (SELECT MAX(m) FROM rows)
  GROUP BY ALL
)
SELECT *, CASE WHEN SUM(balance) OVER w = 0 THEN 0.0 ELSE balance / SUM(balance) OVER w END AS share
FROM moves WINDOW w AS (PARTITION BY year, month, segment, from_band)
