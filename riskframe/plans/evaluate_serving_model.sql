-- Serving-model ranking and budget metrics per time split (budget from the train positive rate).
WITH RECURSIVE pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
nd AS (SELECT * FROM tree_nodes WHERE model_version = (SELECT model_version FROM model_catalog WHERE is_serving)),
vals AS (SELECT p.transaction_id, v.f AS feature, CASE WHEN isnan(v.x) THEN NULL ELSE v.x END AS value
         FROM pay p, (VALUES ('transaction_amt', CAST(transaction_amt AS DOUBLE)), ('card1', CAST(card1 AS DOUBLE)), ('card2', CAST(card2 AS DOUBLE)), ('card3', CAST(card3 AS DOUBLE)), ('card5', CAST(card5 AS DOUBLE)), ('addr1', CAST(addr1 AS DOUBLE)), ('addr2', CAST(addr2 AS DOUBLE)), ('dist1', CAST(dist1 AS DOUBLE)), ('c1', CAST(c1 AS DOUBLE)), ('c2', CAST(c2 AS DOUBLE)), ('c3', CAST(c3 AS DOUBLE)), ('c4', CAST(c4 AS DOUBLE)), ('c5', CAST(c5 AS DOUBLE)), ('c6', CAST(c6 AS DOUBLE)), ('d1', CAST(d1 AS DOUBLE)), ('d2', CAST(d2 AS DOUBLE)), ('d3', CAST(d3 AS DOUBLE)), ('d4', CAST(d4 AS DOUBLE)), ('d5', CAST(d5 AS DOUBLE)), ('d6', CAST(d6 AS DOUBLE)), ('v1', CAST(v1 AS DOUBLE)), ('v2', CAST(v2 AS DOUBLE)), ('v3', CAST(v3 AS DOUBLE)), ('v4', CAST(v4 AS DOUBLE)), ('v5', CAST(v5 AS DOUBLE)), ('v6', CAST(v6 AS DOUBLE)), ('v7', CAST(v7 AS DOUBLE)), ('v8', CAST(v8 AS DOUBLE)), ('v9', CAST(v9 AS DOUBLE)), ('v10', CAST(v10 AS DOUBLE)), ('v11', CAST(v11 AS DOUBLE)), ('v12', CAST(v12 AS DOUBLE)), ('v13', CAST(v13 AS DOUBLE)), ('v14', CAST(v14 AS DOUBLE)), ('v15', CAST(v15 AS DOUBLE)), ('v16', CAST(v16 AS DOUBLE)), ('v17', CAST(v17 AS DOUBLE)), ('v18', CAST(v18 AS DOUBLE)), ('v19', CAST(v19 AS DOUBLE)), ('v20', CAST(v20 AS DOUBLE)), ('v21', CAST(v21 AS DOUBLE)), ('v22', CAST(v22 AS DOUBLE)), ('v23', CAST(v23 AS DOUBLE)), ('v24', CAST(v24 AS DOUBLE))) AS v(f, x)),
walk(transaction_id, tree_id, node_id, depth) AS (
  SELECT p.transaction_id, t.tree_id, 0::BIGINT, 0 FROM pay p, (SELECT DISTINCT tree_id FROM nd) t
  UNION ALL
  SELECT w.transaction_id, w.tree_id,
    CASE WHEN (CASE WHEN v.value IS NULL THEN n.missing_left ELSE v.value <= n.threshold END) THEN n.left_child ELSE n.right_child END,
    w.depth + 1
  FROM walk w JOIN nd n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN vals v ON v.transaction_id = w.transaction_id AND v.feature = n.feature
  WHERE n.left_child IS NOT NULL AND w.depth < 10000),
leaves AS (SELECT w.transaction_id, w.tree_id, n.leaf_value FROM walk w JOIN nd n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
           WHERE n.left_child IS NULL),
sums AS (SELECT p.transaction_id, coalesce(sum(l.leaf_value ORDER BY l.tree_id), 0.0) AS margin FROM pay p LEFT JOIN leaves l USING (transaction_id) GROUP BY p.transaction_id),
scored AS (SELECT transaction_id, margin, 1 / (1 + exp(-margin)) AS p FROM sums),
ranked AS (SELECT *, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS i, count(*) OVER () AS n FROM pay),
sp AS (SELECT transaction_id, is_fraud,
  CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train' WHEN i < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM ranked),
rate AS (SELECT avg(is_fraud) AS r FROM sp WHERE split = 'train'),
s AS (SELECT sp.split, sp.is_fraud AS y, scored.p AS score FROM sp JOIN scored USING (transaction_id)),
pts AS (SELECT split, score, sum(y) AS p, sum(1 - y) AS q FROM s GROUP BY ALL),
cur AS (SELECT *, sum(p) OVER w AS tp, sum(p + q) OVER w AS cum, sum(p) OVER g AS pt, sum(q) OVER g AS nt FROM pts
  WINDOW w AS (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING), g AS (PARTITION BY split)),
k AS (SELECT cur.*, greatest(round_even((pt + nt) * r, 0), 1) AS k FROM cur, rate),
agg AS (SELECT split, any_value(pt) AS pt, any_value(nt) AS nt,
  sum(CASE WHEN pt > 0 THEN p / pt * tp / cum ELSE 0 END) AS average_precision,
  CASE WHEN any_value(pt) > 0 AND any_value(nt) > 0 THEN sum(q * (tp - p / 2.0)) / (any_value(pt) * any_value(nt)) END AS roc_auc,
  max(score) FILTER (WHERE cum >= k) AS threshold, arg_max(tp, score) FILTER (WHERE cum >= k) AS hits,
  arg_max(cum, score) FILTER (WHERE cum >= k) AS flagged FROM k GROUP BY split),
m AS (SELECT *, CASE WHEN flagged > 0 THEN hits / flagged ELSE 0 END AS pr, CASE WHEN pt > 0 THEN hits / pt ELSE 0 END AS rc FROM agg)
SELECT split, (pt + nt)::BIGINT AS rows, pt::BIGINT AS positives, pt / (pt + nt) AS positive_rate, average_precision, roc_auc,
  threshold, pr AS precision_at_budget, rc AS recall_at_budget, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1_at_budget
FROM m
