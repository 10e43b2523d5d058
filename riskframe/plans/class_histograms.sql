-- Per-class density histograms (50 bins on each class's own range) of the 20 most label-correlated columns.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
m AS (SELECT p.*, i.* EXCLUDE (transaction_id) FROM pay p LEFT JOIN card_identity i USING (transaction_id)),
l AS (SELECT is_fraud, v.col AS "column", v.x AS value FROM m, (VALUES ('transaction_dt', CASE WHEN isnan(CAST(transaction_dt AS DOUBLE)) THEN NULL ELSE CAST(transaction_dt AS DOUBLE) END), ('transaction_amt', CASE WHEN isnan(CAST(transaction_amt AS DOUBLE)) THEN NULL ELSE CAST(transaction_amt AS DOUBLE) END), ('card1', CASE WHEN isnan(CAST(card1 AS DOUBLE)) THEN NULL ELSE CAST(card1 AS DOUBLE) END), ('card2', CASE WHEN isnan(CAST(card2 AS DOUBLE)) THEN NULL ELSE CAST(card2 AS DOUBLE) END), ('card3', CASE WHEN isnan(CAST(card3 AS DOUBLE)) THEN NULL ELSE CAST(card3 AS DOUBLE) END), ('card5', CASE WHEN isnan(CAST(card5 AS DOUBLE)) THEN NULL ELSE CAST(card5 AS DOUBLE) END), ('addr1', CASE WHEN isnan(CAST(addr1 AS DOUBLE)) THEN NULL ELSE CAST(addr1 AS DOUBLE) END), ('addr2', CASE WHEN isnan(CAST(addr2 AS DOUBLE)) THEN NULL ELSE CAST(addr2 AS DOUBLE) END), ('dist1', CASE WHEN isnan(CAST(dist1 AS DOUBLE)) THEN NULL ELSE CAST(dist1 AS DOUBLE) END), ('c1', CASE WHEN isnan(CAST(c1 AS DOUBLE)) THEN NULL ELSE CAST(c1 AS DOUBLE) END), ('c2', CASE WHEN isnan(CAST(c2 AS DOUBLE)) THEN NULL ELSE CAST(c2 AS DOUBLE) END), ('c3', CASE WHEN isnan(CAST(c3 AS DOUBLE)) THEN NULL ELSE CAST(c3 AS DOUBLE) END), ('c4', CASE WHEN isnan(CAST(c4 AS DOUBLE)) THEN NULL ELSE CAST(c4 AS DOUBLE) END), ('c5', CASE WHEN isnan(CAST(c5 AS DOUBLE)) THEN NULL ELSE CAST(c5 AS DOUBLE) END), ('c6', CASE WHEN isnan(CAST(c6 AS DOUBLE)) THEN NULL ELSE CAST(c6 AS DOUBLE) END), ('d1', CASE WHEN isnan(CAST(d1 AS DOUBLE)) THEN NULL ELSE CAST(d1 AS DOUBLE) END), ('d2', CASE WHEN isnan(CAST(d2 AS DOUBLE)) THEN NULL ELSE CAST(d2 AS DOUBLE) END), ('d3', CASE WHEN isnan(CAST(d3 AS DOUBLE)) THEN NULL ELSE CAST(d3 AS DOUBLE) END), ('d4', CASE WHEN isnan(CAST(d4 AS DOUBLE)) THEN NULL ELSE CAST(d4 AS DOUBLE) END), ('d5', CASE WHEN isnan(CAST(d5 AS DOUBLE)) THEN NULL ELSE CAST(d5 AS DOUBLE) END), ('d6', CASE WHEN isnan(CAST(d6 AS DOUBLE)) THEN NULL ELSE CAST(d6 AS DOUBLE) END), ('v1', CASE WHEN isnan(CAST(v1 AS DOUBLE)) THEN NULL ELSE CAST(v1 AS DOUBLE) END), ('v2', CASE WHEN isnan(CAST(v2 AS DOUBLE)) THEN NULL ELSE CAST(v2 AS DOUBLE) END), ('v3', CASE WHEN isnan(CAST(v3 AS DOUBLE)) THEN NULL ELSE CAST(v3 AS DOUBLE) END), ('v4', CASE WHEN isnan(CAST(v4 AS DOUBLE)) THEN NULL ELSE CAST(v4 AS DOUBLE) END), ('v5', CASE WHEN isnan(CAST(v5 AS DOUBLE)) THEN NULL ELSE CAST(v5 AS DOUBLE) END), ('v6', CASE WHEN isnan(CAST(v6 AS DOUBLE)) THEN NULL ELSE CAST(v6 AS DOUBLE) END), ('v7', CASE WHEN isnan(CAST(v7 AS DOUBLE)) THEN NULL ELSE CAST(v7 AS DOUBLE) END), ('v8', CASE WHEN isnan(CAST(v8 AS DOUBLE)) THEN NULL ELSE CAST(v8 AS DOUBLE) END), ('v9', CASE WHEN isnan(CAST(v9 AS DOUBLE)) THEN NULL ELSE CAST(v9 AS DOUBLE) END), ('v10', CASE WHEN isnan(CAST(v10 AS DOUBLE)) THEN NULL ELSE CAST(v10 AS DOUBLE) END), ('v11', CASE WHEN isnan(CAST(v11 AS DOUBLE)) THEN NULL ELSE CAST(v11 AS DOUBLE) END), ('v12', CASE WHEN isnan(CAST(v12 AS DOUBLE)) THEN NULL ELSE CAST(v12 AS DOUBLE) END), ('v13', CASE WHEN isnan(CAST(v13 AS DOUBLE)) THEN NULL ELSE CAST(v13 AS DOUBLE) END), ('v14', CASE WHEN isnan(CAST(v14 AS DOUBLE)) THEN NULL ELSE CAST(v14 AS DOUBLE) END), ('v15', CASE WHEN isnan(CAST(v15 AS DOUBLE)) THEN NULL ELSE CAST(v15 AS DOUBLE) END), ('v16', CASE WHEN isnan(CAST(v16 AS DOUBLE)) THEN NULL ELSE CAST(v16 AS DOUBLE) END), ('v17', CASE WHEN isnan(CAST(v17 AS DOUBLE)) THEN NULL ELSE CAST(v17 AS DOUBLE) END), ('v18', CASE WHEN isnan(CAST(v18 AS DOUBLE)) THEN NULL ELSE CAST(v18 AS DOUBLE) END), ('v19', CASE WHEN isnan(CAST(v19 AS DOUBLE)) THEN NULL ELSE CAST(v19 AS DOUBLE) END), ('v20', CASE WHEN isnan(CAST(v20 AS DOUBLE)) THEN NULL ELSE CAST(v20 AS DOUBLE) END), ('v21', CASE WHEN isnan(CAST(v21 AS DOUBLE)) THEN NULL ELSE CAST(v21 AS DOUBLE) END), ('v22', CASE WHEN isnan(CAST(v22 AS DOUBLE)) THEN NULL ELSE CAST(v22 AS DOUBLE) END), ('v23', CASE WHEN isnan(CAST(v23 AS DOUBLE)) THEN NULL ELSE CAST(v23 AS DOUBLE) END), ('v24', CASE WHEN isnan(CAST(v24 AS DOUBLE)) THEN NULL ELSE CAST(v24 AS DOUBLE) END), ('id_01', CASE WHEN isnan(CAST(id_01 AS DOUBLE)) THEN NULL ELSE CAST(id_01 AS DOUBLE) END), ('id_02', CASE WHEN isnan(CAST(id_02 AS DOUBLE)) THEN NULL ELSE CAST(id_02 AS DOUBLE) END), ('id_05', CASE WHEN isnan(CAST(id_05 AS DOUBLE)) THEN NULL ELSE CAST(id_05 AS DOUBLE) END), ('id_06', CASE WHEN isnan(CAST(id_06 AS DOUBLE)) THEN NULL ELSE CAST(id_06 AS DOUBLE) END), ('id_11', CASE WHEN isnan(CAST(id_11 AS DOUBLE)) THEN NULL ELSE CAST(id_11 AS DOUBLE) END)) AS v(col, x) WHERE v.x IS NOT NULL),
a AS (SELECT "column", count(*) AS rows, regr_sxy(is_fraud::DOUBLE, value) AS sxy, regr_sxx(is_fraud::DOUBLE, value) AS sxx,
  regr_syy(is_fraud::DOUBLE, value) AS syy FROM l GROUP BY "column"),
cols AS (SELECT unnest(['transaction_dt', 'transaction_amt', 'card1', 'card2', 'card3', 'card5', 'addr1', 'addr2', 'dist1', 'c1', 'c2', 'c3', 'c4', 'c5', 'c6', 'd1', 'd2', 'd3', 'd4', 'd5', 'd6', 'v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7', 'v8', 'v9', 'v10', 'v11', 'v12', 'v13', 'v14', 'v15', 'v16', 'v17', 'v18', 'v19', 'v20', 'v21', 'v22', 'v23', 'v24', 'id_01', 'id_02', 'id_05', 'id_06', 'id_11']) AS "column"),
rk AS (SELECT c."column", row_number() OVER (ORDER BY abs(CASE WHEN a.rows >= 2 AND a.sxx > 0 AND a.syy > 0
  THEN a.sxy / sqrt(a.sxx * a.syy) END) DESC NULLS LAST, c."column" COLLATE C) AS rank FROM cols c LEFT JOIN a USING ("column")),
t AS (SELECT l.* FROM l JOIN rk USING ("column") WHERE rk.rank <= 20),
rg AS (SELECT "column", is_fraud, count(*) AS n,
  CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM t GROUP BY ALL),
b AS (SELECT t."column", t.is_fraud, t.value, rg.lo, (rg.hi - rg.lo) / 50.0 AS step, rg.hi FROM t JOIN rg USING ("column", is_fraud)),
g0 AS (SELECT *, least(greatest(floor((value - lo) / step), 0), 49)::BIGINT AS g FROM b),
g1 AS (SELECT "column", is_fraud, CASE WHEN value < lo + g * step THEN g - 1
  WHEN g <> 49 AND value >= lo + (g + 1) * step THEN g + 1 ELSE g END + 1 AS bin FROM g0),
c AS (SELECT "column", is_fraud, bin, count(*) AS k FROM g1 GROUP BY ALL)
SELECT rg."column", rg.is_fraud::BIGINT AS is_fraud, s.bin::BIGINT AS bin, rg.lo + (s.bin - 1) * ((rg.hi - rg.lo) / 50.0) AS lower,
  CASE WHEN s.bin = 50 THEN rg.hi ELSE rg.lo + s.bin * ((rg.hi - rg.lo) / 50.0) END AS upper,
  coalesce(c.k, 0)::BIGINT AS count, coalesce(c.k, 0) / (rg.n * ((rg.hi - rg.lo) / 50.0)) AS density
FROM rg CROSS JOIN range(1, 51) AS s(bin) LEFT JOIN c ON c."column" = rg."column" AND c.is_fraud = rg.is_fraud AND c.bin = s.bin
