-- Payments with identity rows and identity rows with no payment.
WITH ids AS (SELECT DISTINCT transaction_id FROM card_txn)
SELECT (SELECT count(*) FROM ids)::BIGINT AS payments,
  (SELECT count(*) FROM ids WHERE transaction_id IN (SELECT transaction_id FROM card_identity))::BIGINT AS payments_with_identity,
  100.0 * (SELECT count(*) FROM ids WHERE transaction_id IN (SELECT transaction_id FROM card_identity)) / (SELECT count(*) FROM ids) AS coverage_pct,
  (SELECT count(*) FROM card_identity)::BIGINT AS identity_rows,
  (SELECT count(*) FROM card_identity WHERE transaction_id NOT IN (SELECT transaction_id FROM ids))::BIGINT AS orphan_identity_rows,
  (SELECT count(*) FROM (SELECT transaction_id FROM card_identity GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_identity_ids
