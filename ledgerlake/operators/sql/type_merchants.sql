-- Merge-track typing of every merchant change row (without ingest_ts).
SELECT merchant_id,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
    END AS event_time,
    mcc, country, is_active, op
FROM merchant_changes
