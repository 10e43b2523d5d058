-- Nulls per merged row across v1..v24 and across the eleven identity columns.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT p.transaction_id, ((v1 IS NULL OR isnan(v1))::BIGINT + (v2 IS NULL OR isnan(v2))::BIGINT + (v3 IS NULL OR isnan(v3))::BIGINT + (v4 IS NULL OR isnan(v4))::BIGINT + (v5 IS NULL OR isnan(v5))::BIGINT + (v6 IS NULL OR isnan(v6))::BIGINT + (v7 IS NULL OR isnan(v7))::BIGINT + (v8 IS NULL OR isnan(v8))::BIGINT + (v9 IS NULL OR isnan(v9))::BIGINT + (v10 IS NULL OR isnan(v10))::BIGINT + (v11 IS NULL OR isnan(v11))::BIGINT + (v12 IS NULL OR isnan(v12))::BIGINT + (v13 IS NULL OR isnan(v13))::BIGINT + (v14 IS NULL OR isnan(v14))::BIGINT + (v15 IS NULL OR isnan(v15))::BIGINT + (v16 IS NULL OR isnan(v16))::BIGINT + (v17 IS NULL OR isnan(v17))::BIGINT + (v18 IS NULL OR isnan(v18))::BIGINT + (v19 IS NULL OR isnan(v19))::BIGINT + (v20 IS NULL OR isnan(v20))::BIGINT + (v21 IS NULL OR isnan(v21))::BIGINT + (v22 IS NULL OR isnan(v22))::BIGINT + (v23 IS NULL OR isnan(v23))::BIGINT + (v24 IS NULL OR isnan(v24))::BIGINT)::BIGINT AS v_null_count, ((i.id_01 IS NULL OR isnan(i.id_01))::BIGINT + (i.id_02 IS NULL OR isnan(i.id_02))::BIGINT + (i.id_05 IS NULL OR isnan(i.id_05))::BIGINT + (i.id_06 IS NULL OR isnan(i.id_06))::BIGINT + (i.id_11 IS NULL OR isnan(i.id_11))::BIGINT + (i.id_12 IS NULL)::BIGINT + (i.id_15 IS NULL)::BIGINT + (i.id_30 IS NULL)::BIGINT + (i.id_31 IS NULL)::BIGINT + (i.id_33 IS NULL)::BIGINT + (i.id_38 IS NULL)::BIGINT)::BIGINT AS id_null_count
FROM pay p LEFT JOIN card_identity i USING (transaction_id)
