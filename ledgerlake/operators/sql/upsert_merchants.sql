-- Keyed upsert of merchants, ordered as for transactions.
WITH typed AS (
    SELECT merchant_id,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time,
        mcc, country, is_active, op, 1 AS is_change, batch_no, line_no, src_file
    FROM merchant_changes WHERE merchant_id IS NOT NULL
), cands AS (
    SELECT * FROM typed
    UNION ALL
    SELECT merchant_id, event_time, mcc, country, is_active, op, 0, NULL, NULL, NULL FROM merchant_state
)
SELECT merchant_id, event_time, mcc, country, is_active, op
FROM cands
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY is_change DESC, batch_no DESC NULLS LAST,
    event_time DESC NULLS LAST,
    CASE WHEN op IS NULL THEN -1 WHEN op = 'I' THEN 0 WHEN op = 'U' THEN 1 WHEN op = 'D' THEN 2 ELSE 3 END DESC,
    line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
