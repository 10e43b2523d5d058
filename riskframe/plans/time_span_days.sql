-- First and last payment time and the span in days.
SELECT min(transaction_dt) AS min_dt, max(transaction_dt) AS max_dt,
  (max(transaction_dt) - min(transaction_dt)) / 86400.0 AS span_days FROM card_txn
