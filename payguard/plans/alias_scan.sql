-- Campaign export with typed numbers and dates.
WITH raw AS (SELECT * FROM campaign_rows),
num AS (
  SELECT Campaign_ID AS campaign_id, Date, Channel_Used AS channel, Campaign_Type AS campaign_type,
         TRY_CAST(trim(regexp_replace(Acquisition_Cost, '[$%,]', '', 'g')) AS DOUBLE) AS cac,
         TRY_CAST(trim(regexp_replace(ROI, '[$%,]', '', 'g')) AS DOUBLE) AS roi,
         TRY_CAST(trim(regexp_replace(Conversion_Rate, '[$%,]', '', 'g')) AS DOUBLE) AS conversion,
         TRY_CAST(trim(regexp_replace(Clicks, '[$%,]', '', 'g')) AS DOUBLE) AS clicks,
         TRY_CAST(trim(regexp_replace(Impressions, '[$%,]', '', 'g')) AS DOUBLE) AS impressions
  FROM raw
)
SELECT campaign_id,
       CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
            THEN CAST(try_strptime(substr(Date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
       channel, campaign_type,
       CASE WHEN isnan(cac) THEN NULL ELSE cac END AS cac,
       CASE WHEN isnan(roi) THEN NULL ELSE roi END AS roi,
       CASE WHEN isnan(conversion) THEN NULL ELSE conversion END AS conversion,
       CAST(trunc(CASE WHEN isnan(clicks) THEN NULL ELSE clicks END) AS BIGINT) AS clicks,
       CAST(trunc(CASE WHEN isnan(impressions) THEN NULL ELSE impressions END) AS BIGINT) AS impressions
FROM num
