-- Stored keys carried by two or more raw change rows with op I, U or D.
SELECT tx_id, count(*)::BIGINT AS change_rows, count(DISTINCT (src_file, line_no))::BIGINT AS distinct_lines
FROM txn_changes
WHERE tx_id IS NOT NULL AND op IN ('I', 'U', 'D') AND tx_id IN (SELECT tx_id FROM txn_state)
GROUP BY tx_id HAVING count(*) > 1
