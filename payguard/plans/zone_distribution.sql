-- Zone counts and shares of parsed ingest events at the default threshold pair (.35, .65).
WITH s AS (
  SELECT least(1.0, greatest(CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END, 0.0) / 5000) AS score
  FROM (SELECT TRY_CAST(COALESCE(json_extract_string(body, '$.amount'),
                                 json_extract_string(body, '$.features.TransactionAmt')) AS DOUBLE) AS a
        FROM ingest_requests WHERE channel = 'ingest' AND json_valid(body) AND json_type(body) = 'OBJECT')
), z AS (
  SELECT zone, (SELECT COUNT(*) FROM s WHERE CASE zone WHEN 'ALLOW' THEN score < 0.35
                                                      WHEN 'REVIEW' THEN score >= 0.35 AND score < 0.65
                                                      ELSE score >= 0.65 END) AS n,
         (SELECT COUNT(*) FROM s) AS total
  FROM (VALUES ('ALLOW'), ('REVIEW'), ('BLOCK')) v(zone)
)
SELECT 0.35 AS low, 0.65 AS high, zone, CAST(n AS BIGINT) AS count,
       CASE WHEN total > 0 THEN 100.0 * n / total ELSE 0.0 END AS pct
FROM z
