-- Days whose revenue or count differs between the states before and after each batch.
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
, days AS (
    SELECT b, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS cnt,
           sum(CASE WHEN status = 'APPROVED' THEN coalesce(amount, 0) ELSE 0 END) AS gross
    FROM live GROUP BY ALL
), pairs AS (
    SELECT s.b AS batch_no, d.dt, coalesce(o.gross, 0) AS old_gross, coalesce(n.gross, 0) AS new_gross,
           coalesce(o.cnt, 0) AS old_cnt, coalesce(n.cnt, 0) AS new_cnt
    FROM steps s CROSS JOIN (SELECT DISTINCT dt FROM days) d
    LEFT JOIN days o ON o.b IS NOT DISTINCT FROM s.earlier AND o.dt = d.dt
    LEFT JOIN days n ON n.b = s.b AND n.dt = d.dt
)
SELECT batch_no, dt, CAST(old_gross AS DECIMAL(28,2)) AS old_gross, CAST(new_gross AS DECIMAL(28,2)) AS new_gross, old_cnt, new_cnt
FROM pairs WHERE old_gross <> new_gross OR old_cnt <> new_cnt
