-- Per payment statistics over the non-null vendor values v1..v24.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
vals AS (SELECT transaction_id, v FROM pay, (VALUES (v1), (v2), (v3), (v4), (v5), (v6), (v7), (v8), (v9), (v10), (v11), (v12), (v13), (v14), (v15), (v16), (v17), (v18), (v19), (v20), (v21), (v22), (v23), (v24)) AS t(v)),
clean AS (SELECT transaction_id, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM vals)
SELECT transaction_id, count(v)::BIGINT AS v_nonnull_count, avg(v) AS v_mean, stddev_samp(v) AS v_std,
  min(v) AS v_min, max(v) AS v_max
FROM clean GROUP BY transaction_id
