-- Upsert-track typing of merchant rows.
SELECT merchant_id,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
    mcc, country, is_active, op
FROM merchant_changes
