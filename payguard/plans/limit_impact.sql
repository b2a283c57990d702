-- Fraud loss and affected payments under the default limit scenarios per period and type.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), t AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, transaction_type,
         COUNT(amount) AS total_count, COALESCE(SUM(amount) FILTER (WHERE isFraud = 1), 0) AS loss
  FROM pay GROUP BY 1, 2, 3
), scen(scenario_id, transaction_type, new_limit) AS (
  VALUES ('tighter', 'PAYMENT', 50000000.0), ('looser', 'PAYMENT', 150000000.0),
         ('cash_out_cut', 'CASH_OUT', 15000000.0), ('transfer_same', 'TRANSFER', 200000000.0)
), j AS (
  SELECT s.scenario_id, year, month, transaction_type, total_count, loss,
         CAST(s.new_limit AS DOUBLE) / p.txn_limit AS r
  FROM t JOIN scen s USING (transaction_type) JOIN wallet_products p USING (transaction_type)
)
SELECT scenario_id, year, month, transaction_type, r AS ratio, loss,
       CASE WHEN r < 1 THEN loss * (1 - least(0.8, 1.5 * (1 - r))) ELSE loss * (1 + least(0.3, 0.3 * (r - 1))) END AS new_loss,
       CAST(floor(total_count * least(0.15, greatest(0.02, 0.05 - 0.1 * (r - 1)))) AS BIGINT) AS affected
FROM j
