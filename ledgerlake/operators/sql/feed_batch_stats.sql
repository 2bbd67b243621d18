-- Per delivery batch: lines, distinct lines, valid I/U/D, invalid lines, distinct keys.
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
    SELECT *, (tx_id IS NOT NULL AND op IN ('I', 'U', 'D') AND ts IS NOT NULL AND amt IS NOT NULL) IS TRUE AS ok
    FROM typed
), d AS (
    SELECT batch_no, count(*)::BIGINT AS distinct_lines,
           count(*) FILTER (WHERE ok AND op = 'I')::BIGINT AS inserts,
           count(*) FILTER (WHERE ok AND op = 'U')::BIGINT AS updates,
           count(*) FILTER (WHERE ok AND op = 'D')::BIGINT AS deletes,
           count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid,
           count(DISTINCT tx_id)::BIGINT AS keys
    FROM judged GROUP BY batch_no
), l AS (SELECT batch_no, count(*)::BIGINT AS lines FROM txn_changes GROUP BY batch_no)
SELECT batch_no, lines, distinct_lines, inserts, updates, deletes, invalid, keys
FROM l JOIN d USING (batch_no)
