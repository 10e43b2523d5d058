-- Fraud rate by whether the two e-mail domains match, on all payments and on those with both domains.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
m AS (SELECT is_fraud, coalesce(p_emaildomain = r_emaildomain, false)::BIGINT AS email_match,
  p_emaildomain IS NOT NULL AND r_emaildomain IS NOT NULL AS has_both FROM pay),
s AS (SELECT 'all' AS subset, * FROM m UNION ALL SELECT 'both_present', * FROM m WHERE has_both)
SELECT subset, email_match, count(*)::BIGINT AS rows, avg(is_fraud) AS fraud_rate FROM s GROUP BY subset, email_match
