-- Bundle-discount what-if for every ordered service pair and default discount.
WITH pay AS (
  SELECT type AS service, nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), p AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, service, nameOrig, amount FROM pay),
us AS (SELECT DISTINCT year, month, service, nameOrig FROM p),
n AS (SELECT year, month, COUNT(DISTINCT nameOrig) AS users_all FROM p GROUP BY 1, 2),
s AS (SELECT p.year, p.month, p.service, COUNT(DISTINCT nameOrig) AS users, SUM(amount) * w.fee_rate AS revenue,
             w.margin_rate
      FROM p LEFT JOIN wallet_products w ON w.transaction_type = p.service GROUP BY 1, 2, 3, w.fee_rate, w.margin_rate),
pairs AS (
  SELECT a.year, a.month, a.service AS service_a, b.service AS service_b, COUNT(*) AS support_count
  FROM us a JOIN us b ON a.year = b.year AND a.month = b.month AND a.nameOrig = b.nameOrig AND a.service <> b.service
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT pairs.year, pairs.month, service_a, service_b, support_count / sa.users AS confidence,
         (support_count / sa.users) / (sb.users / n.users_all) AS lift, sa.revenue AS revenue_a, sb.revenue AS revenue_b,
         sa.margin_rate AS ma, sb.margin_rate AS mb
  FROM pairs JOIN n USING (year, month)
  JOIN s sa ON sa.year = pairs.year AND sa.month = pairs.month AND sa.service = service_a
  JOIN s sb ON sb.year = pairs.year AND sb.month = pairs.month AND sb.service = service_b
), x AS (
  SELECT r.*, CAST(d AS DOUBLE) AS discount_pct, revenue_a * d / 100 AS loss_a,
         revenue_b * (lift - 1) * (d / 10) * confidence * (1 + 0.03 * d) AS gain_b
  FROM r, (VALUES (5.0), (10.0), (15.0), (20.0)) v(d)
)
SELECT year, month, service_a, service_b, discount_pct, loss_a, gain_b,
       (gain_b * mb - loss_a * ma) / greatest(loss_a * ma, 1.0) AS roi
FROM x
