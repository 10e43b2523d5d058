-- Rates per non-null level of product, card network, card kind and purchaser domain.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
l AS (SELECT t.col AS "column", t.lvl AS level, is_fraud FROM pay,
  (VALUES ('product_cd', product_cd), ('card4', card4), ('card6', card6), ('p_emaildomain', p_emaildomain)) AS t(col, lvl)
  WHERE t.lvl IS NOT NULL),
a AS (SELECT "column", level, count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS negatives,
  count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives, count(*) AS n, avg(is_fraud) AS fraud_rate FROM l GROUP BY ALL)
SELECT "column", level, negatives, positives, fraud_rate,
  row_number() OVER (PARTITION BY "column" ORDER BY fraud_rate DESC, n DESC, level COLLATE C)::BIGINT AS rank FROM a
