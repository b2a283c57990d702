-- Payment mart rows (period, type, region) with their product attributes.
WITH pay AS (
  SELECT type AS transaction_type, amount,
         DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d,
         CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 AS bucket
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), agg AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, transaction_type,
         CASE WHEN bucket < 35 THEN 'North' WHEN bucket < 50 THEN 'Central' ELSE 'South' END AS region,
         COALESCE(SUM(amount), 0) AS total_amount
  FROM pay GROUP BY 1, 2, 3, 4
)
SELECT a.year, a.month, a.transaction_type, a.region, a.total_amount,
       p.product_code, p.display_name, p.fee_rate, p.txn_limit, p.risk_level
FROM agg a LEFT JOIN wallet_products p USING (transaction_type)
