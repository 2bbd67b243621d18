-- Mart after rebuilding whole days from 2025-02-27 on (without last_update_ts).
WITH m AS (SELECT * FROM merchant_state WHERE op IS DISTINCT FROM 'D'),
tx AS (SELECT * FROM txn_state WHERE op IS DISTINCT FROM 'D'
       AND CAST(event_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-02-27')
SELECT dt, merchant_id, country, mcc, gross_amount, tx_cnt FROM revenue_mart WHERE dt < DATE '2025-02-27'
UNION ALL
SELECT CAST(tx.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
       sum(CASE WHEN tx.status = 'APPROVED' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2),
       count(*)::BIGINT
FROM tx LEFT JOIN m USING (merchant_id) GROUP BY ALL
