-- Monthly acquisition funnel from the marketing mart.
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
         TRY_CAST(trim(regexp_replace(Acquisition_Cost, '[$%,]', '', 'g')) AS DOUBLE) AS cac,
         TRY_CAST(trim(regexp_replace(Conversion_Rate, '[$%,]', '', 'g')) AS DOUBLE) AS conv,
         TRY_CAST(trim(regexp_replace(Clicks, '[$%,]', '', 'g')) AS DOUBLE) AS clicks,
         TRY_CAST(trim(regexp_replace(Impressions, '[$%,]', '', 'g')) AS DOUBLE) AS impr
  FROM campaign_rows
), g AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, channel,
         AVG(CASE WHEN isnan(cac) THEN NULL ELSE cac END) AS avg_cac,
         AVG(CASE WHEN isnan(conv) THEN NULL ELSE conv END) AS avg_conversion,
         SUM(CAST(trunc(CASE WHEN isnan(clicks) THEN NULL ELSE clicks END) AS BIGINT)) AS total_clicks,
         SUM(CAST(trunc(CASE WHEN isnan(impr) THEN NULL ELSE impr END) AS BIGINT)) AS total_impressions
  FROM raw WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (year, month) FROM periods) GROUP BY 1, 2, 3
), s AS (SELECT CASE WHEN AVG(avg_conversion) > 1 THEN 100.0 ELSE 1.0 END AS div FROM g),
mart AS (
  SELECT year, month, COALESCE(avg_conversion / div, 0.0) AS conv, COALESCE(total_clicks, 0) AS clicks,
         COALESCE(total_impressions, 0) AS impr,
         COALESCE(avg_cac * total_impressions * (avg_conversion / div), 0.0) AS spend
  FROM g, s
), f AS (
  SELECT year, month, CAST(SUM(impr) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(floor(SUM(impr * conv)) AS BIGINT) AS signups, SUM(spend) AS spend
  FROM mart GROUP BY 1, 2
)
SELECT year, month, impressions, clicks, signups, spend,
       CASE WHEN signups = 0 THEN NULL ELSE spend / signups END AS cac,
       CASE WHEN signups = 0 THEN NULL ELSE spend / signups < 100000 END AS cac_good,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate,
       CASE WHEN clicks = 0 THEN NULL ELSE signups / clicks END AS signup_rate
FROM f
