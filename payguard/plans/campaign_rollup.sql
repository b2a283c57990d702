-- Monthly marketing mart by tidied channel from campaign rows in payment periods.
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
         TRY_CAST(trim(regexp_replace(ROI, '[$%,]', '', 'g')) AS DOUBLE) AS roi,
         TRY_CAST(trim(regexp_replace(Conversion_Rate, '[$%,]', '', 'g')) AS DOUBLE) AS conv,
         TRY_CAST(trim(regexp_replace(Clicks, '[$%,]', '', 'g')) AS DOUBLE) AS clicks,
         TRY_CAST(trim(regexp_replace(Impressions, '[$%,]', '', 'g')) AS DOUBLE) AS impr
  FROM campaign_rows
), rows AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, channel,
         CASE WHEN isnan(cac) THEN NULL ELSE cac END AS cac, CASE WHEN isnan(roi) THEN NULL ELSE roi END AS roi,
         CASE WHEN isnan(conv) THEN NULL ELSE conv END AS conv,
         CAST(trunc(CASE WHEN isnan(clicks) THEN NULL ELSE clicks END) AS BIGINT) AS clicks,
         CAST(trunc(CASE WHEN isnan(impr) THEN NULL ELSE impr END) AS BIGINT) AS impr
  FROM raw WHERE d IS NOT NULL
), g AS (
  SELECT year, month, channel, AVG(cac) AS avg_cac, AVG(roi) AS avg_roi, AVG(conv) AS avg_conversion,
         SUM(clicks) AS total_clicks, SUM(impr) AS total_impressions
  FROM rows JOIN periods USING (year, month) GROUP BY 1, 2, 3
), s AS (SELECT CASE WHEN AVG(avg_conversion) > 1 THEN 100.0 ELSE 1.0 END AS div FROM g),
a AS (SELECT g.* REPLACE (avg_conversion / s.div AS avg_conversion) FROM g, s)
SELECT year, month, channel, COALESCE(avg_cac, 0.0) AS avg_cac, COALESCE(avg_roi, 0.0) AS avg_roi,
       COALESCE(avg_conversion, 0.0) AS avg_conversion, CAST(COALESCE(total_clicks, 0) AS BIGINT) AS total_clicks,
       CAST(COALESCE(total_impressions, 0) AS BIGINT) AS total_impressions,
       COALESCE(avg_cac * total_impressions * avg_conversion, 0.0) AS campaign_spend,
       COALESCE(avg_cac * (1 + avg_roi / 100), 0.0) AS ltv_estimated
FROM a
