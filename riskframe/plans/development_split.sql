-- Train and val payments of the 70/15/15 time split; test withheld.
WITH pay AS (SELECT transaction_id, any_value(transaction_dt) AS transaction_dt, any_value(is_fraud) AS is_fraud FROM card_txn GROUP BY transaction_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT transaction_id, transaction_dt, is_fraud,
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked)
SELECT transaction_id, split FROM sp WHERE split <> 'test'
