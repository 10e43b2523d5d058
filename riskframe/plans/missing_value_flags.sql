-- 0/1 missing flags per distinct payment for dist1, r_emaildomain, d2, d5, d6.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, (dist1 IS NULL OR isnan(dist1))::BIGINT AS is_missing_dist1,
  (r_emaildomain IS NULL)::BIGINT AS is_missing_r_emaildomain, (d2 IS NULL OR isnan(d2))::BIGINT AS is_missing_d2,
  (d5 IS NULL OR isnan(d5))::BIGINT AS is_missing_d5, (d6 IS NULL OR isnan(d6))::BIGINT AS is_missing_d6
FROM pay
