-- Both-domains-present flag and suffix after the last dot of each e-mail domain.
WITH pay AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, (p_emaildomain IS NOT NULL AND r_emaildomain IS NOT NULL)::BIGINT AS both_emails_present,
  CASE WHEN p_emaildomain IS NULL THEN NULL ELSE split_part(p_emaildomain, '.', -1) END AS p_email_suffix,
  CASE WHEN r_emaildomain IS NULL THEN NULL ELSE split_part(r_emaildomain, '.', -1) END AS r_email_suffix
FROM pay
