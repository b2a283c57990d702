-- What each card did in the seconds before each of its transactions.
SELECT t.TransactionID, COUNT(h.TransactionID) AS n_before,
       COUNT(h.TransactionID) FILTER (WHERE h.TransactionDT >= t.TransactionDT - 86400) AS n_day_before,
       AVG(h.TransactionAmt) FILTER (WHERE NOT isnan(h.TransactionAmt)) AS mean_amount_before,
       t.TransactionDT - MAX(h.TransactionDT) AS seconds_since_last
FROM card_txns t LEFT JOIN card_txns h ON h.card1 = t.card1 AND h.TransactionDT < t.TransactionDT
GROUP BY t.TransactionID, t.TransactionDT
