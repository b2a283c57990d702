-- Revenue under the default fee scenarios per period and payment type.
WITH pay AS (
  SELECT type AS transaction_type, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), t AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, transaction_type,
         COALESCE(SUM(amount), 0) AS total_amount
  FROM pay GROUP BY 1, 2, 3
), scen(scenario_id, transaction_type, new_rate) AS (
  VALUES ('fee_up', 'PAYMENT', 0.02), ('fee_down', 'PAYMENT', 0.01), ('transfer_free', 'TRANSFER', 0.001),
         ('cash_out_up', 'CASH_OUT', 0.015)
), j AS (
  SELECT s.scenario_id, t.year, t.month, t.transaction_type, t.total_amount, p.fee_rate AS old_rate,
         CAST(s.new_rate AS DOUBLE) AS new_rate,
         -0.5 * (CAST(s.new_rate AS DOUBLE) - p.fee_rate) / p.fee_rate AS v
  FROM t JOIN scen s USING (transaction_type) JOIN wallet_products p USING (transaction_type)
)
SELECT scenario_id, year, month, transaction_type, total_amount * old_rate AS old_revenue,
       total_amount * new_rate * (1 + v) AS new_revenue,
       total_amount * new_rate * (1 + v) - total_amount * old_rate AS revenue_change,
       CASE WHEN total_amount * old_rate = 0 THEN 0.0
            ELSE 100.0 * (total_amount * new_rate * (1 + v) - total_amount * old_rate) / (total_amount * old_rate) END AS percent_change,
       100.0 * v AS volume_change_pct
FROM j
