-- Day, hour of day and weekday relative to the time origin.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, floor(transaction_dt / 86400)::BIGINT AS transaction_day,
  ((floor(transaction_dt / 3600)::BIGINT % 24 + 24) % 24) AS transaction_hour,
  ((floor(transaction_dt / 86400)::BIGINT % 7 + 7) % 7) AS transaction_weekday
FROM pay
