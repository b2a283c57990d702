-- Valid, bad-date and out-of-range campaign and ticket rows per period.
WITH periods AS (
  SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM wallet_payments
        WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT'))
), dates AS (
  SELECT 'campaigns' AS source, Date AS raw FROM campaign_rows
  UNION ALL SELECT 'tickets', Created_Date FROM support_tickets
), parsed AS (
  SELECT source, CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                      THEN CAST(try_strptime(substr(raw, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM dates
), marked AS (
  SELECT source, CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m, d,
         EXISTS (SELECT 1 FROM periods p WHERE p.year = year(d) AND p.month = month(d)) AS ok
  FROM parsed
)
SELECT source, CASE WHEN d IS NULL THEN 'bad_date' WHEN ok THEN 'valid' ELSE 'out_of_range' END AS status,
       y AS year, m AS month, CAST(COUNT(*) AS BIGINT) AS rows
FROM marked GROUP BY 1, 2, 3, 4
