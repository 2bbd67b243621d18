-- What a three-clause merge would do with each distinct change line.
WITH lines AS (
    SELECT src_file, line_no, tx_id, op FROM txn_changes
    QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
), per_key AS (
    SELECT tx_id, count(*) AS n FROM lines WHERE tx_id IS NOT NULL GROUP BY tx_id
), j AS (
    SELECT l.*, (l.tx_id IN (SELECT tx_id FROM txn_state)) IS TRUE AS matched, p.n
    FROM lines l LEFT JOIN per_key p USING (tx_id)
)
SELECT src_file, line_no, tx_id, op, matched,
       CASE WHEN matched AND op = 'D' THEN 'delete'
            WHEN matched AND op IN ('I', 'U') THEN 'update'
            WHEN NOT matched AND op IN ('I', 'U') THEN 'insert'
            ELSE 'ignore' END AS action,
       coalesce(n, 1)::BIGINT AS rows_for_key
FROM j
