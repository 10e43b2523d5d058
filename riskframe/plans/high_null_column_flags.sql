-- Train null rate of every payment column and whether it is strictly above 0.4.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
tr AS (SELECT * FROM sp WHERE split = 'train'),
l AS (SELECT t.col AS "column", t.isn FROM tr, (VALUES ('transaction_amt', (transaction_amt IS NULL OR isnan(transaction_amt))), ('product_cd', (product_cd IS NULL)), ('card1', (card1 IS NULL)), ('card2', (card2 IS NULL OR isnan(card2))), ('card3', (card3 IS NULL OR isnan(card3))), ('card4', (card4 IS NULL)), ('card5', (card5 IS NULL OR isnan(card5))), ('card6', (card6 IS NULL)), ('addr1', (addr1 IS NULL OR isnan(addr1))), ('addr2', (addr2 IS NULL OR isnan(addr2))), ('dist1', (dist1 IS NULL OR isnan(dist1))), ('p_emaildomain', (p_emaildomain IS NULL)), ('r_emaildomain', (r_emaildomain IS NULL)), ('c1', (c1 IS NULL OR isnan(c1))), ('c2', (c2 IS NULL OR isnan(c2))), ('c3', (c3 IS NULL OR isnan(c3))), ('c4', (c4 IS NULL OR isnan(c4))), ('c5', (c5 IS NULL OR isnan(c5))), ('c6', (c6 IS NULL OR isnan(c6))), ('d1', (d1 IS NULL OR isnan(d1))), ('d2', (d2 IS NULL OR isnan(d2))), ('d3', (d3 IS NULL OR isnan(d3))), ('d4', (d4 IS NULL OR isnan(d4))), ('d5', (d5 IS NULL OR isnan(d5))), ('d6', (d6 IS NULL OR isnan(d6))), ('m1', (m1 IS NULL)), ('m2', (m2 IS NULL)), ('m3', (m3 IS NULL)), ('m4', (m4 IS NULL)), ('v1', (v1 IS NULL OR isnan(v1))), ('v2', (v2 IS NULL OR isnan(v2))), ('v3', (v3 IS NULL OR isnan(v3))), ('v4', (v4 IS NULL OR isnan(v4))), ('v5', (v5 IS NULL OR isnan(v5))), ('v6', (v6 IS NULL OR isnan(v6))), ('v7', (v7 IS NULL OR isnan(v7))), ('v8', (v8 IS NULL OR isnan(v8))), ('v9', (v9 IS NULL OR isnan(v9))), ('v10', (v10 IS NULL OR isnan(v10))), ('v11', (v11 IS NULL OR isnan(v11))), ('v12', (v12 IS NULL OR isnan(v12))), ('v13', (v13 IS NULL OR isnan(v13))), ('v14', (v14 IS NULL OR isnan(v14))), ('v15', (v15 IS NULL OR isnan(v15))), ('v16', (v16 IS NULL OR isnan(v16))), ('v17', (v17 IS NULL OR isnan(v17))), ('v18', (v18 IS NULL OR isnan(v18))), ('v19', (v19 IS NULL OR isnan(v19))), ('v20', (v20 IS NULL OR isnan(v20))), ('v21', (v21 IS NULL OR isnan(v21))), ('v22', (v22 IS NULL OR isnan(v22))), ('v23', (v23 IS NULL OR isnan(v23))), ('v24', (v24 IS NULL OR isnan(v24)))) AS t(col, isn))
SELECT "column", avg(isn::DOUBLE) AS train_null_rate, avg(isn::DOUBLE) > 0.4 AS flagged FROM l GROUP BY "column"
