-- Services per period classified against the period's median stacked revenue and users.
WITH pay AS (
  SELECT type AS service, nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), p AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, service, nameOrig, amount FROM pay),
us AS (SELECT DISTINCT year, month, service, nameOrig FROM p),
rev AS (SELECT p.year, p.month, p.service, SUM(amount) * w.fee_rate AS revenue
        FROM p LEFT JOIN wallet_products w ON w.transaction_type = p.service GROUP BY 1, 2, 3, w.fee_rate),
pairs AS (
  SELECT a.year, a.month, a.service AS service_a, b.service AS service_b, COUNT(*) AS support_count
  FROM us a JOIN us b ON a.year = b.year AND a.month = b.month AND a.nameOrig = b.nameOrig AND a.service <> b.service
  GROUP BY 1, 2, 3, 4
), stack AS (
  SELECT pairs.year, pairs.month, service_a AS service, ra.revenue AS rev, support_count FROM pairs
  JOIN rev ra ON ra.year = pairs.year AND ra.month = pairs.month AND ra.service = service_a
  UNION ALL
  SELECT pairs.year, pairs.month, service_b, rb.revenue, support_count FROM pairs
  JOIN rev rb ON rb.year = pairs.year AND rb.month = pairs.month AND rb.service = service_b
), t AS (
  SELECT year, month, service, SUM(rev) AS pair_revenue, CAST(SUM(support_count) AS BIGINT) AS users FROM stack GROUP BY 1, 2, 3
), m AS (SELECT year, month, median(pair_revenue) AS mr, median(users) AS mu FROM t GROUP BY 1, 2)
SELECT year, month, service, pair_revenue, users,
       CASE WHEN pair_revenue >= mr AND users >= mu THEN 'star' WHEN pair_revenue >= mr THEN 'cash_cow'
            WHEN users >= mu THEN 'question_mark' ELSE 'dog' END AS quadrant
FROM t JOIN m USING (year, month)
