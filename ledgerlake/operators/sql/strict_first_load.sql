-- Mart of the merge-based first load as of 2025-03-30 12:00 UTC (without last_update_ts).
WITH tx AS (
    SELECT tx_id,
        CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts,
        merchant_id, status,
        CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
        END AS amount
    FROM txn_changes WHERE op IN ('I', 'U')
), m AS (SELECT merchant_id, country, mcc FROM merchant_changes WHERE op IN ('I', 'U'))
SELECT CAST(tx.ts AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
       sum(CASE WHEN tx.status = 'APPROVED' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2) AS gross_amount,
       count(*)::BIGINT AS tx_cnt
FROM tx LEFT JOIN m USING (merchant_id)
WHERE tx.ts >= TIMESTAMPTZ '2025-03-28 12:00:00+00'
GROUP BY ALL
