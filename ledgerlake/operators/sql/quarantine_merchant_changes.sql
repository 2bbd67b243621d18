-- Distinct merchant change lines that fail a rule, with the first failed rule.
WITH lines AS (
    SELECT * FROM merchant_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), judged AS (
    SELECT *, CASE WHEN merchant_id IS NULL THEN 'null_key'
                   WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                   WHEN NOT coalesce(regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?'), false)
                        OR TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) IS NULL
                   THEN 'bad_time' END AS reason
    FROM lines
)
SELECT src_file, line_no, batch_no, reason, merchant_id, event_time, mcc, country, is_active, op
FROM judged WHERE reason IS NOT NULL
