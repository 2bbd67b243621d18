-- UTC days that a delivery of transaction and merchant changes can alter.
WITH lines AS (
    SELECT * FROM txn_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
        END AS amt
    FROM lines
), valid AS (
    SELECT tx_id, ts AS event_time, merchant_id, user_id, amt AS amount, currency, status, op,
           src_file, batch_no, line_no,
           CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END AS op_rank
    FROM typed
    WHERE tx_id IS NOT NULL AND op IN ('I', 'U', 'D') AND ts IS NOT NULL AND amt IS NOT NULL
)
, mlines AS (
    SELECT * FROM merchant_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), mvalid AS (
    SELECT merchant_id FROM mlines
    WHERE merchant_id IS NOT NULL AND op IN ('I', 'U', 'D')
      AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      AND TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) IS NOT NULL
)
SELECT DISTINCT dt FROM (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt FROM txn_state WHERE tx_id IN (SELECT tx_id FROM valid)
    UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM valid
    UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM txn_state
        WHERE op IS DISTINCT FROM 'D' AND merchant_id IN (SELECT merchant_id FROM mvalid)
    UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM valid
        WHERE merchant_id IN (SELECT merchant_id FROM mvalid)
) WHERE dt IS NOT NULL
