-- Per text column the spread of fraud rates among levels with at least 100 rows; top 10.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
m AS (SELECT p.*, i.* EXCLUDE (transaction_id) FROM pay p LEFT JOIN card_identity i USING (transaction_id)),
l AS (SELECT is_fraud, v.col AS "column", v.lvl AS level FROM m, (VALUES ('product_cd', product_cd), ('card4', card4), ('card6', card6), ('p_emaildomain', p_emaildomain), ('r_emaildomain', r_emaildomain), ('m1', m1), ('m2', m2), ('m3', m3), ('m4', m4), ('id_12', id_12), ('id_15', id_15), ('id_30', id_30), ('id_31', id_31), ('id_33', id_33), ('id_38', id_38), ('device_type', device_type), ('device_info', device_info)) AS v(col, lvl) WHERE v.lvl IS NOT NULL),
lv AS (SELECT "column", level, count(*) AS n, avg(is_fraud) AS rate FROM l GROUP BY ALL HAVING count(*) >= 100),
c AS (SELECT "column", count(*)::BIGINT AS levels_used, max(rate) AS max_rate, min(rate) AS min_rate, max(rate) - min(rate) AS spread
  FROM lv GROUP BY "column" HAVING count(*) >= 2)
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY spread DESC, "column" COLLATE C)::BIGINT AS rank FROM c) WHERE rank <= 10
