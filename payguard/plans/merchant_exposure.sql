-- Risk-band mix and suspected hidden-merchant exposure per period from account profiles.
WITH pay AS (
  SELECT nameOrig, amount, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d
  FROM wallet_payments
  WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT') AND amount IS NOT NULL
), acct AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, nameOrig,
         SUM(amount) * 30 / COUNT(DISTINCT d) AS vol
  FROM pay GROUP BY 1, 2, 3
), p AS (
  SELECT *, CASE WHEN COUNT(*) OVER (PARTITION BY year, month) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY year, month ORDER BY vol) END AS anomaly,
         NOT starts_with(nameOrig, 'M') AND vol > 100000000 AS sus,
         vol * CASE WHEN starts_with(nameOrig, 'M') THEN 0.15 ELSE 0.02 END AS rev,
         CASE WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 35 THEN 'North'
              WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 50 THEN 'Central' ELSE 'South' END AS region
  FROM acct
), b AS (
  SELECT *, CASE WHEN anomaly > 0.75 THEN 'HIGH' WHEN anomaly > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk FROM p
), top AS (
  SELECT year, month, arg_min(region, (-n, region)) AS top_region
  FROM (SELECT year, month, region, COUNT(*) AS n FROM b WHERE sus GROUP BY 1, 2, 3) GROUP BY 1, 2
), agg AS (
  SELECT year, month, COUNT(*) AS n_accounts, COUNT(*) FILTER (WHERE risk = 'HIGH') AS n_high,
         COUNT(*) FILTER (WHERE risk = 'MEDIUM') AS n_medium, COUNT(*) FILTER (WHERE risk = 'LOW') AS n_low,
         COUNT(*) FILTER (WHERE sus) AS suspects, COUNT(*) FILTER (WHERE sus AND risk = 'HIGH') AS suspects_high_risk,
         CASE WHEN COALESCE(SUM(rev), 0) = 0 THEN 0.0 ELSE 100.0 * COALESCE(SUM(rev) FILTER (WHERE sus), 0) / SUM(rev) END AS pct
  FROM b GROUP BY 1, 2
)
SELECT year, month, CAST(n_accounts AS BIGINT) AS n_accounts, CAST(n_high AS BIGINT) AS n_high,
       CAST(n_medium AS BIGINT) AS n_medium, CAST(n_low AS BIGINT) AS n_low, CAST(suspects AS BIGINT) AS suspects,
       CASE WHEN suspects >= 30 THEN 'high' WHEN suspects >= 10 THEN 'medium' ELSE 'low' END AS suspect_band,
       CAST(suspects_high_risk AS BIGINT) AS suspects_high_risk, top_region, pct AS suspect_revenue_pct,
       CASE WHEN pct > 10 THEN 'high' WHEN pct > 5 THEN 'medium' ELSE 'low' END AS revenue_band
FROM agg LEFT JOIN top USING (year, month)
