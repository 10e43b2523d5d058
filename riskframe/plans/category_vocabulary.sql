-- Train code table per text column: levels by train count desc then level; one unseen code per column.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT * EXCLUDE (i, n),
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
m AS (SELECT sp.*, i.* EXCLUDE (transaction_id) FROM sp LEFT JOIN card_identity i USING (transaction_id) WHERE sp.split = 'train'),
l AS (SELECT t.col AS "column", t.lvl AS level FROM m, (VALUES ('product_cd', coalesce(product_cd, '__MISSING__')), ('card4', coalesce(card4, '__MISSING__')), ('card6', coalesce(card6, '__MISSING__')), ('p_emaildomain', coalesce(p_emaildomain, '__MISSING__')), ('r_emaildomain', coalesce(r_emaildomain, '__MISSING__')), ('m1', coalesce(m1, '__MISSING__')), ('m2', coalesce(m2, '__MISSING__')), ('m3', coalesce(m3, '__MISSING__')), ('m4', coalesce(m4, '__MISSING__')), ('id_12', coalesce(id_12, '__MISSING__')), ('id_15', coalesce(id_15, '__MISSING__')), ('id_30', coalesce(id_30, '__MISSING__')), ('id_31', coalesce(id_31, '__MISSING__')), ('id_33', coalesce(id_33, '__MISSING__')), ('id_38', coalesce(id_38, '__MISSING__')), ('device_type', coalesce(device_type, '__MISSING__')), ('device_info', coalesce(device_info, '__MISSING__'))) AS t(col, lvl)),
c AS (SELECT "column", level, count(*)::BIGINT AS train_count FROM l GROUP BY ALL),
k AS (SELECT *, (row_number() OVER (PARTITION BY "column" ORDER BY train_count DESC, level COLLATE C) - 1)::BIGINT AS code FROM c)
SELECT "column", level, train_count, code FROM k
UNION ALL
SELECT "column", NULL, 0::BIGINT, (max(code) + 1)::BIGINT FROM k GROUP BY "column"
