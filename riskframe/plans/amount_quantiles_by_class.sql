-- Upper quantiles of the amount within each class.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
q AS (SELECT is_fraud, quantile_cont(transaction_amt, [0.5, 0.75, 0.9, 0.95, 0.99]) AS qs FROM pay GROUP BY is_fraud)
SELECT is_fraud, ([0.5, 0.75, 0.9, 0.95, 0.99])[i]::DOUBLE AS p, qs[i] AS quantile FROM q, range(1, 6) AS r(i)
