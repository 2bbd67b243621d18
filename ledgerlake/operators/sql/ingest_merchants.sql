-- Merchant state after applying every valid change newest-wins (without ingest_ts).
WITH unused AS (SELECT 1)
, mlines AS (
    SELECT * FROM merchant_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), mtyped AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM mlines
), mcands AS (
    SELECT merchant_id, ts AS event_time, mcc, country, is_active, op,
           CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END AS op_rank, 0 AS stored, batch_no, line_no, src_file
    FROM mtyped WHERE merchant_id IS NOT NULL AND op IN ('I', 'U', 'D') AND ts IS NOT NULL
    UNION ALL
    SELECT merchant_id, event_time, mcc, country, is_active, op,
           CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END, 1, NULL, NULL, NULL
    FROM merchant_state
), m_after AS (
    SELECT merchant_id, event_time, mcc, country, is_active, op
    FROM mcands
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY event_time DESC, op_rank DESC NULLS LAST,
        stored DESC, batch_no DESC NULLS LAST, line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
)
SELECT * FROM m_after
