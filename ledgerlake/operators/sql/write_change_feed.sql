-- Distinct delivered lines with their batch and kind of change.
SELECT batch_no, nullif(regexp_extract(src_file, '_(new|upd|del)\.jsonl$', 1), '') AS kind,
       tx_id, event_time, merchant_id, user_id, amount, currency, status, op
FROM txn_changes
QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
