-- One row per delivered line (src_file, line_no).
SELECT * FROM txn_changes
QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY batch_no) = 1
