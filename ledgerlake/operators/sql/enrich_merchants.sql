-- Every stored transaction with its merchant's country and mcc (any op).
SELECT t.*, m.country, m.mcc FROM txn_state t LEFT JOIN merchant_state m USING (merchant_id)
