-- Merchant revenue concentration per period.
WITH m AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameDest AS merchant,
         SUM(amount) * (SELECT fee_rate FROM wallet_products WHERE transaction_type = 'PAYMENT') AS revenue
  FROM (SELECT nameDest, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM wallet_payments
        WHERE type = 'PAYMENT' AND amount IS NOT NULL AND starts_with(nameDest, 'M'))
  GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, merchant) AS rk FROM m),
agg AS (
  SELECT year, month, CAST(COUNT(*) AS BIGINT) AS n_merchants, arg_min(merchant, rk) AS top_merchant,
         CASE WHEN SUM(revenue) = 0 THEN 0.0 ELSE 100.0 * SUM(revenue) FILTER (WHERE rk <= 3) / SUM(revenue) END AS top3_share
  FROM r GROUP BY 1, 2
)
SELECT *, CASE WHEN top3_share > 70 THEN 'high' WHEN top3_share > 50 THEN 'moderate' ELSE 'low' END AS level FROM agg
