-- Population stability index of live payments against the training split, by month and feature.
WITH split AS (
  SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS position, COUNT(*) OVER () AS n FROM card_txns
), base AS (
  SELECT TransactionAmt AS amt, CAST(card1 AS DOUBLE) AS card1, addr1,
         CAST(((floor(TransactionDT / 3600) % 24) + 24) % 24 AS DOUBLE) AS hour, ProductCD, DeviceInfo
  FROM split LEFT JOIN card_identity USING (TransactionID) WHERE position < floor(n * 0.7::DOUBLE)
), bodies AS (
  SELECT received_at, body, TRY_CAST(COALESCE(json_extract_string(body, '$.amount'), json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a,
         TRY_CAST(COALESCE(json_extract_string(body, '$.transaction_dt'), json_extract_string(body, '$.features.TransactionDT')) AS DOUBLE) AS dt
  FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT'
), live AS (
  SELECT CAST(year(received_at) AS INTEGER) AS year, CAST(month(received_at) AS INTEGER) AS month,
         CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END AS amt,
         trunc(TRY_CAST(json_extract_string(body, '$.features.card1') AS DOUBLE)) AS card1,
         TRY_CAST(json_extract_string(body, '$.features.addr1') AS DOUBLE) AS addr1,
         ((floor(trunc(dt) / 3600) % 24) + 24) % 24 AS hour,
         json_extract_string(body, '$.features.ProductCD') AS ProductCD, json_extract_string(body, '$.device_info') AS DeviceInfo
  FROM bodies
), base_long AS (
  SELECT unnest(['TransactionAmt', 'card1', 'addr1', 'hour', 'ProductCD', 'DeviceInfo']) AS feature,
         unnest([amt, card1, addr1, hour, NULL, NULL]) AS x, unnest([NULL, NULL, NULL, NULL, ProductCD, DeviceInfo]) AS s FROM base
), live_long AS (
  SELECT year, month, unnest(['TransactionAmt', 'card1', 'addr1', 'hour', 'ProductCD', 'DeviceInfo']) AS feature,
         unnest([amt, card1, addr1, hour, NULL, NULL]) AS x, unnest([NULL, NULL, NULL, NULL, ProductCD, DeviceInfo]) AS s FROM live
), ranked AS (
  SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS r, COUNT(*) OVER (PARTITION BY feature) AS n
  FROM base_long WHERE x IS NOT NULL AND NOT isnan(x)
), edges AS (
  SELECT DISTINCT feature, MIN(x) AS edge FROM ranked, range(1, 10) k(k) WHERE r * 10 >= n * k GROUP BY feature, k
), groups AS (
  SELECT feature, 'none' AS g FROM (SELECT DISTINCT feature FROM base_long)
  UNION ALL SELECT DISTINCT feature, '=' || s FROM base_long WHERE s IS NOT NULL
  UNION ALL SELECT unnest(['ProductCD', 'DeviceInfo']), 'other'
  UNION ALL SELECT feature, CAST(unnest(range(COUNT(*) + 1)) AS VARCHAR) FROM edges GROUP BY feature
), base_n AS (
  SELECT feature, CASE WHEN s IS NOT NULL THEN '=' || s WHEN x IS NULL OR isnan(x) THEN 'none'
         ELSE CAST((SELECT COUNT(*) FROM edges e WHERE e.feature = b.feature AND e.edge < b.x) AS VARCHAR) END AS g, COUNT(*) AS n
  FROM base_long b GROUP BY ALL
), live_n AS (
  SELECT year, month, feature, CASE WHEN s IS NOT NULL THEN CASE WHEN (feature, '=' || s) IN (SELECT (feature, g) FROM groups) THEN '=' || s ELSE 'other' END
         WHEN x IS NULL OR isnan(x) THEN 'none'
         ELSE CAST((SELECT COUNT(*) FROM edges e WHERE e.feature = l.feature AND e.edge < l.x) AS VARCHAR) END AS g, COUNT(*) AS n
  FROM live_long l GROUP BY ALL
), months AS (
  SELECT year, month, COUNT(*) AS n_events FROM live GROUP BY ALL
), shares AS (
  SELECT m.year, m.month, g.feature, n_events,
         (COALESCE(l.n, 0) + 0.5::DOUBLE) / (n_events + 0.5 * COUNT(*) OVER w) AS live_share,
         (COALESCE(b.n, 0) + 0.5::DOUBLE) / ((SELECT COUNT(*) FROM base) + 0.5 * COUNT(*) OVER w) AS base_share
  FROM months m CROSS JOIN groups g
  LEFT JOIN live_n l ON l.year = m.year AND l.month = m.month AND l.feature = g.feature AND l.g = g.g
  LEFT JOIN base_n b ON b.feature = g.feature AND b.g = g.g
  WINDOW w AS (PARTITION BY m.year, m.month, g.feature)
)
SELECT year, month, feature, n_events, SUM((live_share - base_share) * ln(live_share / base_share)) AS psi,
       SUM((live_share - base_share) * ln(live_share / base_share)) > 0.2 AS drifted
FROM shares GROUP BY year, month, feature, n_events
