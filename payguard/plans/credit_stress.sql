-- Credit policy what-if per period and segment for the default scenarios (k = 15).
WITH snaps AS (SELECT DISTINCT ON (loan_id, snapshot_month) * FROM loan_snapshots),
rows AS (
  SELECT CAST(year(snapshot_month) AS INTEGER) AS year, CAST(month(snapshot_month) AS INTEGER) AS month,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment,
         COALESCE(region, 'Unknown') AS region, interest_rate, days_past_due,
         COALESCE(outstanding_balance, 0.6 * credit_limit) AS balance
  FROM snaps
), mart AS (
  SELECT year, month, segment, region, AVG(interest_rate) AS interest_rate,
         COALESCE(SUM(balance), 0) AS total_outstanding,
         CASE WHEN COALESCE(SUM(balance), 0) = 0 THEN 0.0
              ELSE 100.0 * COALESCE(SUM(balance) FILTER (WHERE days_past_due > 90), 0) / SUM(balance) END AS npl_rate,
         COALESCE(SUM(balance * interest_rate / 1200), 0) AS revenue_interest
  FROM rows GROUP BY 1, 2, 3, 4
), seg AS (
  SELECT year, month, segment, SUM(total_outstanding) AS total_outstanding, SUM(revenue_interest) AS revenue_interest,
         AVG(interest_rate) AS interest_rate, AVG(npl_rate) AS npl_rate
  FROM mart GROUP BY 1, 2, 3
), scen(scenario_id, segment, limit_change, rate_change) AS (
  VALUES ('tighten_students', 'Student', -0.1, 1.0), ('expand_business', 'Small Business', 0.2, -0.5),
         ('retiree_rate_cut', 'Retiree', 0.0, -1.0)
), j AS (
  SELECT s.scenario_id, seg.*, greatest(0.1, npl_rate + 15 * s.limit_change) + 0.1 * s.rate_change AS new_npl,
         CASE WHEN interest_rate = 0 THEN revenue_interest
              ELSE revenue_interest * (interest_rate + s.rate_change) / interest_rate END AS new_interest
  FROM seg JOIN scen s USING (segment)
)
SELECT scenario_id, year, month, segment, CAST(new_npl AS DOUBLE) AS new_npl, CAST(new_interest AS DOUBLE) AS new_interest,
       CAST(new_interest - total_outstanding * new_npl / 100 AS DOUBLE) AS margin
FROM j
