-- Per split, payments scored by version 7 and 8 and those only one of them scored.
WITH pay AS (SELECT transaction_id, any_value(transaction_dt) AS transaction_dt, any_value(is_fraud) AS is_fraud FROM card_txn GROUP BY transaction_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT transaction_id, transaction_dt, is_fraud,
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
a AS (SELECT m.transaction_id, coalesce(sp.split, 'none') AS split FROM model_scores m LEFT JOIN sp USING (transaction_id) WHERE model_version = 7),
b AS (SELECT m.transaction_id, coalesce(sp.split, 'none') AS split FROM model_scores m LEFT JOIN sp USING (transaction_id) WHERE model_version = 8),
j AS (SELECT coalesce(a.split, b.split) AS split, a.transaction_id AS ia, b.transaction_id AS ib
      FROM a FULL OUTER JOIN b ON a.transaction_id = b.transaction_id AND a.split = b.split AND a.split <> 'none')
SELECT split, count(ia)::BIGINT AS baseline_rows, count(ib)::BIGINT AS candidate_rows,
  count(ia) FILTER (WHERE ib IS NULL)::BIGINT AS only_baseline, count(ib) FILTER (WHERE ia IS NULL)::BIGINT AS only_candidate,
  count(ia) FILTER (WHERE ib IS NULL) = 0 AND count(ib) FILTER (WHERE ia IS NULL) = 0 AND count(ia) = count(ib) AS aligned
FROM (SELECT split FROM sp UNION SELECT split FROM j) AS s LEFT JOIN j USING (split) GROUP BY split
