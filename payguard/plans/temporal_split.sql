-- 70/15/15 split by (TransactionDT, TransactionID) order.
WITH r AS (
  SELECT TransactionID, CAST(row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS BIGINT) AS position,
         COUNT(*) OVER () AS n
  FROM card_txns
)
SELECT TransactionID, position,
       CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN position < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END AS split
FROM r
