-- Train counts of eleven columns per merged row; null is a level; unseen values give 1.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
m AS (SELECT sp.transaction_id, sp.split, sp.card1, sp.card2, sp.card3, sp.card5, sp.addr1, sp.addr2, sp.product_cd, sp.p_emaildomain, sp.r_emaildomain, i.device_type, i.device_info FROM sp LEFT JOIN card_identity i USING (transaction_id))
, c_card1 AS (SELECT card1 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY card1)
, c_card2 AS (SELECT card2 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY card2)
, c_card3 AS (SELECT card3 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY card3)
, c_card5 AS (SELECT card5 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY card5)
, c_addr1 AS (SELECT addr1 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY addr1)
, c_addr2 AS (SELECT addr2 AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY addr2)
, c_product_cd AS (SELECT product_cd AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY product_cd)
, c_p_emaildomain AS (SELECT p_emaildomain AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY p_emaildomain)
, c_r_emaildomain AS (SELECT r_emaildomain AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY r_emaildomain)
, c_device_type AS (SELECT device_type AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY device_type)
, c_device_info AS (SELECT device_info AS v, count(*) AS k FROM m WHERE split = 'train' GROUP BY device_info)
SELECT m.transaction_id, m.split, coalesce(c_card1.k, 1)::BIGINT AS card1_count, coalesce(c_card2.k, 1)::BIGINT AS card2_count, coalesce(c_card3.k, 1)::BIGINT AS card3_count, coalesce(c_card5.k, 1)::BIGINT AS card5_count, coalesce(c_addr1.k, 1)::BIGINT AS addr1_count, coalesce(c_addr2.k, 1)::BIGINT AS addr2_count, coalesce(c_product_cd.k, 1)::BIGINT AS product_cd_count, coalesce(c_p_emaildomain.k, 1)::BIGINT AS p_emaildomain_count, coalesce(c_r_emaildomain.k, 1)::BIGINT AS r_emaildomain_count, coalesce(c_device_type.k, 1)::BIGINT AS device_type_count, coalesce(c_device_info.k, 1)::BIGINT AS device_info_count FROM m
LEFT JOIN c_card1 ON m.card1 IS NOT DISTINCT FROM c_card1.v
LEFT JOIN c_card2 ON m.card2 IS NOT DISTINCT FROM c_card2.v
LEFT JOIN c_card3 ON m.card3 IS NOT DISTINCT FROM c_card3.v
LEFT JOIN c_card5 ON m.card5 IS NOT DISTINCT FROM c_card5.v
LEFT JOIN c_addr1 ON m.addr1 IS NOT DISTINCT FROM c_addr1.v
LEFT JOIN c_addr2 ON m.addr2 IS NOT DISTINCT FROM c_addr2.v
LEFT JOIN c_product_cd ON m.product_cd IS NOT DISTINCT FROM c_product_cd.v
LEFT JOIN c_p_emaildomain ON m.p_emaildomain IS NOT DISTINCT FROM c_p_emaildomain.v
LEFT JOIN c_r_emaildomain ON m.r_emaildomain IS NOT DISTINCT FROM c_r_emaildomain.v
LEFT JOIN c_device_type ON m.device_type IS NOT DISTINCT FROM c_device_type.v
LEFT JOIN c_device_info ON m.device_info IS NOT DISTINCT FROM c_device_info.v
