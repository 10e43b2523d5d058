-- Amount summary overall and per class.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
g AS (SELECT 'all' AS "group", transaction_amt FROM pay UNION ALL SELECT CAST(is_fraud AS VARCHAR), transaction_amt FROM pay)
SELECT "group", count(transaction_amt)::BIGINT AS count, avg(transaction_amt) AS mean, stddev_samp(transaction_amt) AS std,
  min(transaction_amt) AS min, quantile_cont(transaction_amt, 0.25) AS q25, quantile_cont(transaction_amt, 0.5) AS median,
  quantile_cont(transaction_amt, 0.75) AS q75, max(transaction_amt) AS max
FROM g GROUP BY "group"
