-- Every payment row as delivered, left-joined to its identity rows on the payment id.
SELECT t.transaction_id, t.* EXCLUDE (transaction_id), i.* EXCLUDE (transaction_id)
FROM card_txn t LEFT JOIN card_identity i ON t.transaction_id = i.transaction_id
