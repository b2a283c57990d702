-- Hour, day, week and log amount of each card transaction.
SELECT TransactionID,
       CAST(((floor(TransactionDT / 3600) % 24) + 24) % 24 AS DOUBLE) AS hour,
       CAST(floor(TransactionDT / 86400) AS DOUBLE) AS day,
       CAST(floor(TransactionDT / 604800) AS DOUBLE) AS week,
       ln(1 + CASE WHEN TransactionAmt IS NULL OR isnan(TransactionAmt) OR TransactionAmt < 0 THEN 0
                   ELSE TransactionAmt END) AS log_amount
FROM card_txns
