-- Stored transactions whose op is not exactly D.
SELECT * FROM txn_state WHERE op IS DISTINCT FROM 'D'
