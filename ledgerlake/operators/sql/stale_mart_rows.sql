-- Mart rows that no live transaction of the same merchant and UTC day supports.
SELECT m.* FROM revenue_mart m
WHERE NOT EXISTS (
    SELECT 1 FROM txn_state t
    WHERE t.op IS DISTINCT FROM 'D' AND t.merchant_id = m.merchant_id
      AND CAST(t.event_time AT TIME ZONE 'UTC' AS DATE) = m.dt)
