-- Upsert-track typing: strict yyyy-MM-ddTHH:mm:ssZ time, decimal amount.
SELECT tx_id,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
    merchant_id, user_id,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount,
    currency, status, op
FROM txn_changes
