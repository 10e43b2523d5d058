-- Seconds since the same card's previous payment in (transaction_dt, transaction_id) order.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, CASE WHEN card1 IS NULL THEN NULL ELSE
  transaction_dt - lag(transaction_dt) OVER (PARTITION BY card1 ORDER BY transaction_dt, transaction_id) END::BIGINT
  AS seconds_since_previous
FROM pay
