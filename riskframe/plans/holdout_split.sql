-- Two-way 80/20 time split of the distinct payments.
WITH pay AS (SELECT transaction_id, any_value(transaction_dt) AS transaction_dt FROM card_txn GROUP BY transaction_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay)
SELECT transaction_id, CASE WHEN i < floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM ranked
