-- Amount z-score against the card's train mean/std with global train backoff.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
tr AS (SELECT * FROM sp WHERE split = 'train'),
g AS (SELECT avg(transaction_amt) AS gm, stddev_samp(transaction_amt) AS gs FROM tr),
c AS (SELECT card1, count(*) AS k, avg(transaction_amt) AS m, stddev_samp(transaction_amt) AS s FROM tr
      WHERE card1 IS NOT NULL GROUP BY card1),
j AS (SELECT sp.transaction_id, sp.split, sp.transaction_amt, coalesce(c.m, g.gm) AS card1_amt_mean,
        CASE WHEN c.k >= 2 THEN c.s ELSE g.gs END AS card1_amt_std
      FROM sp LEFT JOIN c ON sp.card1 = c.card1 CROSS JOIN g)
SELECT transaction_id, split, card1_amt_mean, card1_amt_std,
  CASE WHEN card1_amt_std IS NULL OR card1_amt_std = 0 OR isnan((transaction_amt - card1_amt_mean) / card1_amt_std)
       OR isinf((transaction_amt - card1_amt_mean) / card1_amt_std) THEN 0.0
       ELSE (transaction_amt - card1_amt_mean) / card1_amt_std END AS card1_amt_zscore
FROM j
