-- Update records for live stored transactions: amount x 1.1 to cents, approved, at 2025-03-01 00:00 UTC.
SELECT tx_id, '2025-03-01T00:00:00Z' AS event_time, merchant_id, user_id,
       CAST(CAST(round(amount * 1.1, 2) AS DECIMAL(38,2)) AS VARCHAR) AS amount, currency,
       'APPROVED' AS status, 'U' AS op
FROM txn_state WHERE op IS DISTINCT FROM 'D'
