-- Share of each label value among distinct payments.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT is_fraud, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share FROM pay GROUP BY is_fraud
