-- Mart after merging the trailing-window revenue rows by (dt, merchant_id) (without last_update_ts).
WITH tx AS (
    SELECT * FROM txn_state WHERE op IS DISTINCT FROM 'D' AND event_time >= TIMESTAMPTZ '2025-02-27 12:00:00+00'
), m AS (SELECT * FROM merchant_state WHERE op IS DISTINCT FROM 'D'),
src AS (
    SELECT CAST(tx.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
           sum(CASE WHEN tx.status = 'APPROVED' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2) AS gross_amount,
           count(*)::BIGINT AS tx_cnt
    FROM tx LEFT JOIN m USING (merchant_id) GROUP BY ALL
)
SELECT s.* FROM revenue_mart r JOIN src s ON r.dt = s.dt AND r.merchant_id = s.merchant_id
UNION ALL
SELECT dt, merchant_id, country, mcc, gross_amount, tx_cnt FROM revenue_mart r
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.dt = r.dt AND s.merchant_id = r.merchant_id)
UNION ALL
SELECT * FROM src s
WHERE NOT EXISTS (SELECT 1 FROM revenue_mart r WHERE s.dt = r.dt AND s.merchant_id = r.merchant_id)
