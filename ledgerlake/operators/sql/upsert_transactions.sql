-- Keyed upsert: last change by batch, time, op rank (null<I<U<D<other), line; changes beat the stored row.
WITH typed AS (
    SELECT tx_id,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
        merchant_id, user_id,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount,
        currency, status, op, 1 AS is_change, batch_no, line_no, src_file
    FROM txn_changes WHERE tx_id IS NOT NULL
), cands AS (
    SELECT * FROM typed
    UNION ALL
    SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op, 0, NULL, NULL, NULL
    FROM txn_state
)
SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op
FROM cands
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY is_change DESC, batch_no DESC NULLS LAST,
    event_time DESC NULLS LAST,
    CASE WHEN op IS NULL THEN -1 WHEN op = 'I' THEN 0 WHEN op = 'U' THEN 1 WHEN op = 'D' THEN 2 ELSE 3 END DESC,
    line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
