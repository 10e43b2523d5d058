-- Fraud rate per day counted from the first payment.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1), daily AS (SELECT floor((transaction_dt - (SELECT min(transaction_dt) FROM pay)) / 86400)::BIGINT AS day_index,
  count(*)::BIGINT AS rows, sum(is_fraud)::BIGINT AS positives, sum(is_fraud) / count(*) AS fraud_rate FROM pay GROUP BY 1)
SELECT * FROM daily
