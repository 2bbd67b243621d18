-- Distinct change lines that fail a rule, with the first failed rule.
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
), judged AS (
    SELECT *, CASE WHEN tx_id IS NULL THEN 'null_key'
                   WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                   WHEN ts IS NULL THEN 'bad_time'
                   WHEN amt IS NULL THEN 'bad_amount' END AS reason
    FROM typed
)
SELECT src_file, line_no, batch_no, reason, tx_id, event_time, merchant_id, user_id, amount,
       currency, status, op
FROM judged WHERE reason IS NOT NULL
