-- Delete records carrying the last stored values, at 2025-03-01 00:00 UTC.
SELECT tx_id, '2025-03-01T00:00:00Z' AS event_time, merchant_id, user_id,
       CAST(amount AS VARCHAR) AS amount, currency, status, 'D' AS op
FROM txn_state WHERE op IS DISTINCT FROM 'D'
