-- Summary of daily fraud rates with lowest and highest day (earliest wins ties).
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1), daily AS (SELECT floor((transaction_dt - (SELECT min(transaction_dt) FROM pay)) / 86400)::BIGINT AS day_index,
  count(*)::BIGINT AS rows, sum(is_fraud)::BIGINT AS positives, sum(is_fraud) / count(*) AS fraud_rate FROM pay GROUP BY 1)
SELECT count(*)::BIGINT AS count, avg(fraud_rate) AS mean, stddev_samp(fraud_rate) AS std, min(fraud_rate) AS min,
  quantile_cont(fraud_rate, 0.25) AS q25, quantile_cont(fraud_rate, 0.5) AS median, quantile_cont(fraud_rate, 0.75) AS q75,
  max(fraud_rate) AS max, arg_min(day_index, (fraud_rate, day_index)) AS lowest_day,
  arg_min(day_index, (-fraud_rate, day_index)) AS highest_day
FROM daily
