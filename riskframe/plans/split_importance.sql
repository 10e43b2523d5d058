-- Total split gain and split count per payment column in the serving model, ranked; top 20 flagged.
WITH f(feature) AS (VALUES ('transaction_amt'), ('product_cd'), ('card1'), ('card2'), ('card3'), ('card4'), ('card5'), ('card6'), ('addr1'), ('addr2'), ('dist1'), ('p_emaildomain'), ('r_emaildomain'), ('c1'), ('c2'), ('c3'), ('c4'), ('c5'), ('c6'), ('d1'), ('d2'), ('d3'), ('d4'), ('d5'), ('d6'), ('m1'), ('m2'), ('m3'), ('m4'), ('v1'), ('v2'), ('v3'), ('v4'), ('v5'), ('v6'), ('v7'), ('v8'), ('v9'), ('v10'), ('v11'), ('v12'), ('v13'), ('v14'), ('v15'), ('v16'), ('v17'), ('v18'), ('v19'), ('v20'), ('v21'), ('v22'), ('v23'), ('v24')),
g AS (SELECT feature, sum(gain) AS total_gain, count(*) AS split_count FROM tree_nodes
      WHERE model_version = (SELECT model_version FROM model_catalog WHERE is_serving) AND feature IS NOT NULL GROUP BY feature),
j AS (SELECT f.feature, coalesce(g.total_gain, 0.0) AS total_gain, coalesce(g.split_count, 0)::BIGINT AS split_count FROM f LEFT JOIN g USING (feature))
SELECT feature, total_gain, split_count, total_gain > 0 AS active,
  row_number() OVER (ORDER BY total_gain DESC, split_count DESC, feature COLLATE C)::BIGINT AS rank,
  row_number() OVER (ORDER BY total_gain DESC, split_count DESC, feature COLLATE C) <= 20 AS top_20
FROM j
