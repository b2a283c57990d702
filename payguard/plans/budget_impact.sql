-- New users per period under the default budget splits: blended and per-channel cost, verification, activation.
WITH periods AS (
  SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT DATE '2024-01-01' + CAST(floor(step / 24) AS INTEGER) AS d FROM wallet_payments
        WHERE type IN ('PAYMENT', 'TRANSFER', 'CASH_IN', 'CASH_OUT', 'DEBIT'))
), raw AS (
  SELECT CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN CAST(try_strptime(substr(Date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN trim(Channel_Used) IS NULL OR trim(Channel_Used) = '' THEN 'Marketing'
              ELSE array_to_string(list_transform(string_split(lower(trim(Channel_Used)), ' '),
                                                  lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS channel,
         TRY_CAST(trim(regexp_replace(Acquisition_Cost, '[$%,]', '', 'g')) AS DOUBLE) AS cac
  FROM campaign_rows
), g AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, lower(channel) AS ch,
         COALESCE(AVG(CASE WHEN isnan(cac) THEN NULL ELSE cac END), 0.0) AS cac
  FROM raw WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (year, month) FROM periods) GROUP BY 1, 2, 3
), mp AS (SELECT DISTINCT year, month FROM g),
scen(scenario_id, budget, channel, weight) AS (
  VALUES ('digital', 1000000000.0, 'Social', 0.5), ('digital', 1000000000.0, 'In-app', 0.3),
         ('digital', 1000000000.0, 'Search Ads', 0.2),
         ('balanced', 1000000000.0, 'Email', 1.0), ('balanced', 1000000000.0, 'Display', 1.0),
         ('balanced', 1000000000.0, 'Affiliate', 1.0), ('balanced', 1000000000.0, 'Video', 1.0)
), w AS (
  SELECT scenario_id, CAST(budget AS DOUBLE) AS budget, lower(channel) AS ch,
         CAST(weight AS DOUBLE) / SUM(CAST(weight AS DOUBLE)) OVER (PARTITION BY scenario_id) AS w
  FROM scen
), grid AS (
  SELECT w.scenario_id, mp.year, mp.month, w.budget, w.ch, w.w, COALESCE(g.cac, 500000.0) AS cac
  FROM w CROSS JOIN mp LEFT JOIN g ON g.year = mp.year AND g.month = mp.month AND g.ch = w.ch
), a AS (
  SELECT scenario_id, year, month, any_value(budget) AS budget, SUM(w * cac) AS blend,
         SUM(budget * w / cac) AS per_channel, SUM(CASE WHEN ch = 'in-app' THEN w ELSE 0.0 END) AS inapp
  FROM grid GROUP BY 1, 2, 3
)
SELECT scenario_id, year, month, CAST(floor(budget / blend) AS BIGINT) AS blended_users,
       CAST(floor(per_channel) AS BIGINT) AS channel_users,
       floor(per_channel) * (0.5 + 0.2 * inapp) AS verified, 0.75 * floor(per_channel) * (0.5 + 0.2 * inapp) AS activated
FROM a
