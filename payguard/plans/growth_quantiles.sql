-- Low, base and high annual sign-up growth per channel from monthly growth quartiles, projected 3 years.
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
         TRY_CAST(trim(regexp_replace(Conversion_Rate, '[$%,]', '', 'g')) AS DOUBLE) AS conv,
         TRY_CAST(trim(regexp_replace(Impressions, '[$%,]', '', 'g')) AS DOUBLE) AS impr
  FROM campaign_rows
), g AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, channel,
         AVG(CASE WHEN isnan(conv) THEN NULL ELSE conv END) AS avg_conversion,
         SUM(CAST(trunc(CASE WHEN isnan(impr) THEN NULL ELSE impr END) AS BIGINT)) AS total_impressions
  FROM raw WHERE d IS NOT NULL AND (year(d), month(d)) IN (SELECT (year, month) FROM periods) GROUP BY 1, 2, 3
), sc AS (SELECT CASE WHEN AVG(avg_conversion) > 1 THEN 100.0 ELSE 1.0 END AS div FROM g),
s AS (
  SELECT channel, year * 12 + month AS p,
         CAST(floor(COALESCE(total_impressions, 0) * COALESCE(avg_conversion / div, 0.0)) AS BIGINT) AS signups
  FROM g, sc
), r AS (
  SELECT *, lag(signups) OVER (PARTITION BY channel ORDER BY p) AS prev FROM s
), q AS (
  SELECT channel, COUNT(*) FILTER (WHERE prev > 0) AS n_obs,
         quantile_cont(least(2.0, greatest(-0.9, signups / prev - 1)), [0.25, 0.5, 0.75]) FILTER (WHERE prev > 0) AS qs,
         arg_max(signups, p) AS s0
  FROM r GROUP BY 1
), x AS (
  SELECT channel, sc.scenario, n_obs, s0,
         CASE WHEN n_obs < 3 THEN sc.dflt ELSE power(1 + qs[sc.i], 12) - 1 END AS annual_rate
  FROM q, (VALUES ('low', 1, -0.05), ('base', 2, 0.15), ('high', 3, 0.30)) sc(scenario, i, dflt)
), y1 AS (SELECT *, greatest(0, CAST(floor(s0 * (1 + annual_rate)) AS BIGINT)) AS year1 FROM x),
y2 AS (SELECT *, greatest(0, CAST(floor(year1 * (1 + annual_rate)) AS BIGINT)) AS year2 FROM y1)
SELECT channel, scenario, CAST(n_obs AS BIGINT) AS n_obs, CAST(annual_rate AS DOUBLE) AS annual_rate,
       CAST(year1 AS BIGINT) AS year1, CAST(year2 AS BIGINT) AS year2,
       CAST(greatest(0, CAST(floor(year2 * (1 + annual_rate)) AS BIGINT)) AS BIGINT) AS year3
FROM y2
