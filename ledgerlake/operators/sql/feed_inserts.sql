-- Insert records for live stored transactions, keeping each row's time.
SELECT tx_id, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS event_time, merchant_id,
       user_id, CAST(amount AS VARCHAR) AS amount, currency, status, 'I' AS op
FROM txn_state WHERE op IS DISTINCT FROM 'D'
