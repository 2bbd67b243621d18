-- Mart after ingesting both feeds and rebuilding exactly the affected days (without last_update_ts).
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
, cands AS (
    SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op, op_rank,
           0 AS stored, batch_no, line_no, src_file
    FROM valid
    UNION ALL
    SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op,
           CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END, 1, NULL, NULL, NULL
    FROM txn_state
), tx_after AS (
    SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op
    FROM cands
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY event_time DESC, op_rank DESC NULLS LAST,
        stored DESC, batch_no DESC NULLS LAST, line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
)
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
, mvalid AS (
    SELECT DISTINCT merchant_id FROM mtyped
    WHERE merchant_id IS NOT NULL AND op IN ('I', 'U', 'D') AND ts IS NOT NULL
), days AS (
    SELECT DISTINCT dt FROM (
        SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt FROM txn_state WHERE tx_id IN (SELECT tx_id FROM valid)
        UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM valid
        UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM txn_state
            WHERE op IS DISTINCT FROM 'D' AND merchant_id IN (SELECT merchant_id FROM mvalid)
        UNION ALL SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM valid
            WHERE merchant_id IN (SELECT merchant_id FROM mvalid))
), tx AS (SELECT * FROM tx_after WHERE op IS DISTINCT FROM 'D'
          AND CAST(event_time AT TIME ZONE 'UTC' AS DATE) IN (SELECT dt FROM days)),
m AS (SELECT * FROM m_after WHERE op IS DISTINCT FROM 'D')
SELECT dt, merchant_id, country, mcc, gross_amount, tx_cnt FROM revenue_mart
WHERE dt NOT IN (SELECT dt FROM days)
UNION ALL
SELECT CAST(tx.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
       sum(CASE WHEN tx.status = 'APPROVED' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2),
       count(*)::BIGINT
FROM tx LEFT JOIN m USING (merchant_id) GROUP BY ALL
