-- Live transactions that differ between the states before and after each batch.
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
), batches AS (
    SELECT DISTINCT batch_no AS b FROM txn_changes
), states AS (
    SELECT b, tx_id, event_time, merchant_id, user_id, amount, currency, status, op
    FROM batches JOIN cands ON cands.batch_no IS NULL OR cands.batch_no <= b
    QUALIFY row_number() OVER (PARTITION BY b, tx_id ORDER BY event_time DESC, op_rank DESC NULLS LAST,
        stored DESC, batch_no DESC NULLS LAST, line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
    UNION ALL
    SELECT NULL, tx_id, event_time, merchant_id, user_id, amount, currency, status, op FROM txn_state
), live AS (
    SELECT * FROM states WHERE op IS DISTINCT FROM 'D'
), steps AS (
    SELECT b, lag(b) OVER (ORDER BY b) AS earlier FROM batches
)
, pairs AS (
    SELECT coalesce(o.b, n.b) AS batch_no, coalesce(o.tx_id, n.tx_id) AS tx_id, o.tx_id IS NOT NULL AS was, n.tx_id IS NOT NULL AS is_now,
           o, n
    FROM (SELECT s.b, l.* EXCLUDE (b) FROM steps s JOIN live l ON l.b IS NOT DISTINCT FROM s.earlier) o
    FULL JOIN (SELECT * FROM live WHERE b IS NOT NULL) n ON o.b = n.b AND o.tx_id = n.tx_id
    WHERE o.tx_id IS NULL OR n.tx_id IS NULL
       OR (o.event_time, coalesce(o.merchant_id, chr(1)), coalesce(o.user_id, chr(1)), coalesce(o.amount, -0.01), coalesce(o.currency, chr(1)), coalesce(o.status, chr(1)))
       <> (n.event_time, coalesce(n.merchant_id, chr(1)), coalesce(n.user_id, chr(1)), coalesce(n.amount, -0.01), coalesce(n.currency, chr(1)), coalesce(n.status, chr(1)))
)
SELECT batch_no, tx_id, CASE WHEN is_now THEN 'update_before' ELSE 'delete' END AS change, o.event_time, o.merchant_id, o.user_id, o.amount, o.currency, o.status FROM pairs WHERE was
UNION ALL
SELECT batch_no, tx_id, CASE WHEN was THEN 'update_after' ELSE 'insert' END, n.event_time, n.merchant_id, n.user_id, n.amount, n.currency, n.status FROM pairs WHERE is_now
