-- Converted suspected hidden merchants, yearly fees and tax per period and default conversion rate.
WITH pay AS (
  SELECT nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), acct AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameOrig,
         SUM(amount) * 30 / COUNT(DISTINCT d) AS vol
  FROM pay GROUP BY 1, 2, 3
), per AS (
  SELECT year, month, COUNT(*) FILTER (WHERE NOT starts_with(nameOrig, 'M') AND vol > 100000000) AS suspects,
         AVG(vol) FILTER (WHERE NOT starts_with(nameOrig, 'M') AND vol > 100000000) AS mvol
  FROM acct GROUP BY 1, 2
), rates(rate) AS (VALUES (0.1), (0.25), (0.5))
SELECT year, month, CAST(rate AS DOUBLE) AS rate, CAST(suspects AS BIGINT) AS suspects,
       CAST(floor(suspects * rate) AS BIGINT) AS converted,
       COALESCE(floor(suspects * rate) * mvol * 0.02 * 12, 0.0) AS yearly_fees,
       COALESCE(floor(suspects * rate) * mvol * 0.02 * 0.1 * 12, 0.0) AS yearly_tax
FROM per, rates
