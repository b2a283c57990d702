-- Regional payment amount and distinct accounts spread over four areas with fixed weights.
WITH pay AS (
  SELECT type AS transaction_type, amount, isFraud, nameOrig, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d,
         CASE WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 35 THEN 'North'
              WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 50 THEN 'Central' ELSE 'South' END AS region
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), r AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, region,
         COALESCE(SUM(amount), 0) AS amount,
         CASE WHEN COUNT(amount) = 0 THEN 0.0
              ELSE COUNT(*) FILTER (WHERE isFraud = 1 AND amount IS NOT NULL) / COUNT(amount) END AS fraud_rate,
         COUNT(DISTINCT nameOrig) FILTER (WHERE amount IS NOT NULL) AS accounts
  FROM pay GROUP BY 1, 2, 3
), w(region, area, weight) AS (
  VALUES ('North', 'urban', 0.5), ('North', 'rural', 0.3), ('North', 'border', 0.15), ('North', 'island', 0.05),
         ('Central', 'urban', 0.3), ('Central', 'rural', 0.4), ('Central', 'border', 0.1), ('Central', 'island', 0.2),
         ('South', 'urban', 0.6), ('South', 'rural', 0.25), ('South', 'border', 0.05), ('South', 'island', 0.1)
), a AS (
  SELECT year, month, area, amount * weight AS amt, accounts * weight AS acc, fraud_rate
  FROM r JOIN w USING (region)
)
SELECT year, month, area, SUM(amt) AS amount, CAST(SUM(acc) AS DOUBLE) AS accounts,
       CASE WHEN SUM(amt) = 0 THEN 0.0 ELSE SUM(amt * fraud_rate) / SUM(amt) END AS fraud_rate
FROM a GROUP BY 1, 2, 3
