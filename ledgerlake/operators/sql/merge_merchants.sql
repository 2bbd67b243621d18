-- Stored merchants after a three-clause merge of the newest valid change per merchant (without ingest_ts).
WITH lines AS (
    SELECT * FROM merchant_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM lines
), src AS (
    SELECT merchant_id, ts AS event_time, mcc, country, is_active, op FROM typed
    WHERE merchant_id IS NOT NULL AND op IN ('I', 'U', 'D') AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY ts DESC,
        CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC, batch_no DESC, line_no DESC, src_file DESC) = 1
)
SELECT merchant_id, event_time, mcc, country, is_active, op FROM merchant_state
WHERE merchant_id NOT IN (SELECT merchant_id FROM src)
UNION ALL
SELECT * FROM src WHERE op IN ('I', 'U')
