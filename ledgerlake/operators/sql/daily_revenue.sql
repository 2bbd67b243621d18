-- Trailing-window revenue per day and merchant (latest counting), without the run-time stamp.
WITH tx AS (
    SELECT * FROM txn_state WHERE op IS DISTINCT FROM 'D' AND event_time >= TIMESTAMPTZ '2025-02-27 12:00:00+00'
), m AS (SELECT * FROM merchant_state WHERE op IS DISTINCT FROM 'D')
SELECT CAST(tx.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
       sum(CASE WHEN tx.status = 'APPROVED' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2) AS gross_amount,
       count(*)::BIGINT AS tx_cnt
FROM tx LEFT JOIN m USING (merchant_id)
GROUP BY ALL
