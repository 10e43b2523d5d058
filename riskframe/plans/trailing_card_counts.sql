-- Earlier payments of the same card in the trailing 7 and 30 days (same second excluded).
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT a.transaction_id,
  count(b.transaction_id) FILTER (WHERE b.transaction_dt >= a.transaction_dt - 7 * 86400)::BIGINT AS card_count_7d,
  count(b.transaction_id)::BIGINT AS card_count_30d
FROM pay a LEFT JOIN pay b ON a.card1 = b.card1 AND b.transaction_dt < a.transaction_dt
  AND b.transaction_dt >= a.transaction_dt - 30 * 86400
GROUP BY a.transaction_id
