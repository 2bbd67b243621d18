-- Merchants of live transactions without a live dimension row.
WITH tx AS (SELECT * FROM txn_state WHERE op IS DISTINCT FROM 'D')
SELECT tx.merchant_id,
       (tx.merchant_id IN (SELECT merchant_id FROM merchant_state)) IS TRUE AS deleted,
       count(*)::BIGINT AS tx_cnt,
       sum(CASE WHEN status = 'APPROVED' THEN coalesce(amount, 0) ELSE 0 END)::DECIMAL(28,2) AS gross_amount
FROM tx
WHERE tx.merchant_id IS NULL
   OR tx.merchant_id NOT IN (SELECT merchant_id FROM merchant_state WHERE op IS DISTINCT FROM 'D')
GROUP BY tx.merchant_id
