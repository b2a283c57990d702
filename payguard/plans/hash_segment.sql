-- Stable MD5 bucket and region of every paying account.
SELECT nameOrig,
       CAST(CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 35 THEN 'North'
            WHEN CAST(('0x' || substr(md5(nameOrig), 1, 8)) AS UBIGINT) % 100 < 50 THEN 'Central'
            ELSE 'South' END AS region
FROM (SELECT DISTINCT nameOrig FROM wallet_payments WHERE nameOrig IS NOT NULL)
