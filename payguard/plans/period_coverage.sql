-- Distinct periods, first and latest period and rows of each of the six marts.
WITH pay AS (
  SELECT type, amount, nameOrig, DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d,
         CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 AS bucket
  FROM wallet_payments WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT')
), pm AS (
  SELECT DISTINCT year(d) AS y, month(d) AS m, type,
         CASE WHEN bucket < 35 THEN 'North' WHEN bucket < 50 THEN 'Central' ELSE 'South' END AS region FROM pay
), periods AS (SELECT DISTINCT y, m FROM pm),
am AS (SELECT DISTINCT year(d) AS y, month(d) AS m, nameOrig FROM pay WHERE amount IS NOT NULL),
us AS (SELECT DISTINCT year(d) AS y, month(d) AS m, type, nameOrig FROM pay WHERE amount IS NOT NULL),
xs AS (
  SELECT DISTINCT a.y, a.m, a.type, b.type AS tb FROM us a JOIN us b
  ON a.y = b.y AND a.m = b.m AND a.nameOrig = b.nameOrig AND a.type <> b.type
),
cd AS (
  SELECT CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN trim(Channel_Used) IS NULL OR trim(Channel_Used) = '' THEN 'Marketing'
              ELSE array_to_string(list_transform(string_split(lower(trim(Channel_Used)), ' '),
                                                  lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS ch
  FROM campaign_rows
), cm AS (SELECT DISTINCT year(d) AS y, month(d) AS m, ch FROM cd WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (y, m) FROM periods)),
td AS (
  SELECT CASE WHEN regexp_matches(Created_Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Created_Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM support_tickets
), sm AS (SELECT DISTINCT year(d) AS y, month(d) AS m FROM td WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (y, m) FROM periods)),
crm AS (
  SELECT DISTINCT year(snapshot_month) AS y, month(snapshot_month) AS m,
         CASE lower(regexp_replace(trim(segment), '\s+', ' ', 'g'))
              WHEN 'student' THEN 'Student' WHEN 'office worker' THEN 'Office Worker'
              WHEN 'small business' THEN 'Small Business' WHEN 'retiree' THEN 'Retiree'
              WHEN 'gen z' THEN 'Gen Z' WHEN 'market trader' THEN 'Market Trader'
              ELSE regexp_replace(trim(segment), '\s+', ' ', 'g') END AS segment, COALESCE(region, 'Unknown') AS region
  FROM loan_snapshots
), allm AS (
  SELECT 'payment_rollup' AS mart, y, m FROM pm UNION ALL SELECT 'campaign_rollup', y, m FROM cm
  UNION ALL SELECT 'support_rollup', y, m FROM sm UNION ALL SELECT 'credit_rollup', y, m FROM crm
  UNION ALL SELECT 'account_profile', y, m FROM am UNION ALL SELECT 'cross_sell_rules', y, m FROM xs
), g AS (
  SELECT mart, COUNT(DISTINCT y * 12 + m) AS n, MIN(y * 12 + m) AS f, MAX(y * 12 + m) AS l, COUNT(*) AS rows
  FROM allm GROUP BY 1
)
SELECT mart, CAST(n AS BIGINT) AS n_periods, CAST(floor((f - 1) / 12) AS INTEGER) AS first_year,
       CAST((f - 1) % 12 + 1 AS INTEGER) AS first_month, CAST(floor((l - 1) / 12) AS INTEGER) AS latest_year,
       CAST((l - 1) % 12 + 1 AS INTEGER) AS latest_month, CAST(rows AS BIGINT) AS rows
FROM g
