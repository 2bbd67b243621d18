-- Dated periods of each merchant's attributes.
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
), versions AS (
    SELECT * FROM mcands
    QUALIFY row_number() OVER (PARTITION BY merchant_id, event_time ORDER BY op_rank DESC NULLS LAST,
        stored DESC, batch_no DESC NULLS LAST, line_no DESC NULLS LAST, src_file DESC NULLS LAST) = 1
), spans AS (
    SELECT *, lead(event_time) OVER w AS until,
        lag(op) OVER w IS DISTINCT FROM 'D' AND lag(event_time) OVER w IS NOT NULL AND lag(mcc) OVER w IS NOT DISTINCT FROM mcc
        AND lag(country) OVER w IS NOT DISTINCT FROM country AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active AS goes_on
    FROM versions WINDOW w AS (PARTITION BY merchant_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY merchant_id ORDER BY event_time) AS period
    FROM spans WHERE op <> 'D'
), history AS (
    SELECT merchant_id, min(event_time) AS valid_from,
           CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to,
           any_value(mcc) AS mcc, any_value(country) AS country, any_value(is_active) AS is_active
    FROM numbered GROUP BY merchant_id, period
)
SELECT * FROM history
