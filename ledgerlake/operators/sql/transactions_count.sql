-- Rows of the stored transaction state, tombstones included.
SELECT count(*)::BIGINT AS transactions_cnt FROM txn_state
