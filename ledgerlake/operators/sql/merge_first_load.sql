-- Every raw insert or update line, typed, as a merge into an empty table stores it (without ingest_ts).
SELECT tx_id,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
    END AS event_time,
    merchant_id, user_id,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
    END AS amount,
    currency, status, op
FROM txn_changes WHERE op IN ('I', 'U')
