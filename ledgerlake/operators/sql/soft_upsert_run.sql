-- Mart after the keyed-upsert run as of 2025-03-30 12:00 UTC (without last_update_ts).
WITH ttyped AS (
    SELECT tx_id,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
        merchant_id, user_id,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount,
        currency, status, op, 1 AS is_change, batch_no, line_no, src_file
    FROM txn_changes WHERE tx_id IS NOT NULL
), tx_after AS (
    SELECT * FROM (
        SELECT * FROM ttyped
        UNION ALL
        SELECT tx_id, event_time, merchant_id, user_id, amount, currency, status, op, 0, NULL, NULL, NULL
        FROM txn_state)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY is_change DESC, batch_no DESC NULLS LAST,
        event_time DESC NULLS LAST,
        CASE WHEN op IS NULL THEN -1 WHEN op = 'I' THEN 0 WHEN op = 'U' THEN 1 WHEN op = 'D' THEN 2 ELSE 3 END DESC,
        line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
), mtyped AS (
    SELECT merchant_id,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
        mcc, country, is_active, op, 1 AS is_change, batch_no, line_no, src_file
    FROM merchant_changes WHERE merchant_id IS NOT NULL
), m_after AS (
    SELECT * FROM (
        SELECT * FROM mtyped
        UNION ALL
        SELECT merchant_id, event_time, mcc, country, is_active, op, 0, NULL, NULL, NULL FROM merchant_state)
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY is_change DESC, batch_no DESC NULLS LAST,
        event_time DESC NULLS LAST,
        CASE WHEN op IS NULL THEN -1 WHEN op = 'I' THEN 0 WHEN op = 'U' THEN 1 WHEN op = 'D' THEN 2 ELSE 3 END DESC,
        line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
), fresh AS (
    SELECT CAST(t.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, t.merchant_id, m.country, m.mcc,
           sum(CASE WHEN t.status = 'APPROVED' AND t.op IS DISTINCT FROM 'D' THEN coalesce(t.amount, 0) ELSE 0 END)::DECIMAL(18,2) AS gross_amount,
           count(*)::BIGINT AS tx_cnt
    FROM tx_after t LEFT JOIN m_after m USING (merchant_id)
    WHERE t.event_time >= TIMESTAMPTZ '2025-03-28 12:00:00+00'
    GROUP BY ALL
)
SELECT dt, merchant_id, country, mcc, gross_amount, tx_cnt FROM revenue_mart r
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.dt = r.dt AND f.merchant_id = r.merchant_id)
UNION ALL
SELECT * FROM fresh
