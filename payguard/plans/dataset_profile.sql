-- Validation statistics of the joined card data.
WITH j AS (SELECT t.TransactionID, t.isFraud, i.id_01 FROM card_txns t LEFT JOIN card_identity i USING (TransactionID)),
     s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE id_01 IS NULL) AS nulls,
                  COUNT(*) FILTER (WHERE isFraud = 1) AS fraud FROM j),
     i AS (SELECT COUNT(*) AS n_identity,
                  COUNT(*) FILTER (WHERE TransactionID IN (SELECT TransactionID FROM card_txns)) AS matched
           FROM card_identity)
SELECT CAST(s.n AS BIGINT) AS n_transactions, CAST(i.n_identity AS BIGINT) AS n_identity,
       CASE WHEN i.n_identity > 0 THEN round(100.0 * i.matched / i.n_identity, 2) ELSE 0.0 END AS identity_match_pct,
       CASE WHEN s.n > 0 THEN round(100.0 * s.nulls / s.n, 2) ELSE 0.0 END AS joined_null_id01_pct,
       CAST(s.fraud AS BIGINT) AS fraud_count,
       CASE WHEN s.n > 0 THEN round(100.0 * s.fraud / s.n, 4) ELSE 0.0 END AS fraud_pct,
       CAST((SELECT COUNT(*) FROM (DESCRIBE card_identity) WHERE column_name <> 'TransactionID'
             AND column_name NOT IN (SELECT column_name FROM (DESCRIBE card_txns))) AS INTEGER) AS columns_only_in_identity
FROM s, i
