-- Rows of the stored merchant dimension, tombstones included.
SELECT count(*)::BIGINT AS merchants_cnt FROM merchant_state
