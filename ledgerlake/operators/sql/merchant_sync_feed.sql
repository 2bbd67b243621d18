-- Change records that bring the stored merchants up to date with the feed.
WITH mlines AS (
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
, pairs AS (
    SELECT coalesce(n.merchant_id, o.merchant_id) AS merchant_id, n.merchant_id IS NOT NULL AS known,
           n.merchant_id IS NOT NULL AND n.op IS DISTINCT FROM 'D' AS lives, o.merchant_id IS NOT NULL AND o.op IS DISTINCT FROM 'D' AS lived,
           n.mcc IS DISTINCT FROM o.mcc OR n.country IS DISTINCT FROM o.country OR n.is_active IS DISTINCT FROM o.is_active AS differs,
           n, o
    FROM m_after n FULL JOIN merchant_state o ON n.merchant_id = o.merchant_id
)
SELECT merchant_id,
       strftime((CASE WHEN known THEN n.event_time ELSE o.event_time END) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS event_time,
       CASE WHEN known THEN n.mcc ELSE o.mcc END AS mcc, CASE WHEN known THEN n.country ELSE o.country END AS country,
       CASE WHEN known THEN n.is_active ELSE o.is_active END AS is_active,
       CASE WHEN lives AND NOT lived THEN 'I' WHEN lives THEN 'U' ELSE 'D' END AS op
FROM pairs WHERE lives <> lived OR (lives AND differs)
