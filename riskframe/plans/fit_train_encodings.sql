-- Train shares of four columns and (card1, addr1) amount statistics, applied to every split.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
tr AS (SELECT * FROM sp WHERE split = 'train')
, s_card1 AS (SELECT card1 AS v, count(*) / sum(count(*)) OVER () AS share FROM tr WHERE card1 IS NOT NULL GROUP BY card1)
, s_addr1 AS (SELECT addr1 AS v, count(*) / sum(count(*)) OVER () AS share FROM tr WHERE addr1 IS NOT NULL GROUP BY addr1)
, s_p_emaildomain AS (SELECT p_emaildomain AS v, count(*) / sum(count(*)) OVER () AS share FROM tr WHERE p_emaildomain IS NOT NULL GROUP BY p_emaildomain)
, s_card2 AS (SELECT card2 AS v, count(*) / sum(count(*)) OVER () AS share FROM tr WHERE card2 IS NOT NULL GROUP BY card2)
, u AS (SELECT card1, addr1, count(*)::BIGINT AS k, avg(transaction_amt) AS m, coalesce(stddev_samp(transaction_amt), 0) AS sd FROM tr GROUP BY card1, addr1)
SELECT sp.transaction_id, sp.split, coalesce(s_card1.share, 0.0) AS card1_freq, coalesce(s_addr1.share, 0.0) AS addr1_freq, coalesce(s_p_emaildomain.share, 0.0) AS p_emaildomain_freq, coalesce(s_card2.share, 0.0) AS card2_freq, coalesce(u.k, 0)::BIGINT AS uid_tx_count, u.m AS uid_amt_mean, coalesce(u.sd, 0.0) AS uid_amt_std FROM sp
LEFT JOIN s_card1 ON sp.card1 = s_card1.v
LEFT JOIN s_addr1 ON sp.addr1 = s_addr1.v
LEFT JOIN s_p_emaildomain ON sp.p_emaildomain = s_p_emaildomain.v
LEFT JOIN s_card2 ON sp.card2 = s_card2.v
LEFT JOIN u ON sp.card1 IS NOT DISTINCT FROM u.card1 AND sp.addr1 IS NOT DISTINCT FROM u.addr1
