-- Card-and-address key with its train row count, mean and std of amount (unseen: 1, global mean, 0).
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
u AS (SELECT transaction_id, split, transaction_amt,
  coalesce(CAST(card1 AS VARCHAR), 'nan') || '_' ||
  coalesce(CASE WHEN addr1 = floor(addr1) THEN CAST(CAST(addr1 AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(addr1 AS VARCHAR) END, 'nan') AS uid
  FROM sp),
g AS (SELECT avg(transaction_amt) AS gm FROM u WHERE split = 'train'),
s AS (SELECT uid, count(*) AS k, avg(transaction_amt) AS m, coalesce(stddev_samp(transaction_amt), 0) AS sd
      FROM u WHERE split = 'train' GROUP BY uid)
SELECT u.transaction_id, u.split, u.uid, coalesce(s.k, 1)::BIGINT AS uid_count, coalesce(s.m, g.gm) AS uid_amt_mean,
  coalesce(s.sd, 0.0) AS uid_amt_std
FROM u LEFT JOIN s USING (uid) CROSS JOIN g
