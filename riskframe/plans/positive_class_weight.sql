-- Train rows, positives, positive rate and the positive-class weight (1 - r) / r.
WITH pay AS (SELECT transaction_id, any_value(transaction_dt) AS transaction_dt, any_value(is_fraud) AS is_fraud FROM card_txn GROUP BY transaction_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT transaction_id, transaction_dt, is_fraud,
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
t AS (SELECT count(*)::BIGINT AS train_rows, sum(is_fraud)::BIGINT AS train_positives FROM sp WHERE split = 'train')
SELECT train_rows, train_positives, train_positives / train_rows AS positive_rate,
  CASE WHEN train_positives > 0 AND train_positives < train_rows
       THEN (1 - train_positives / train_rows) / (train_positives / train_rows) END AS positive_weight
FROM t
