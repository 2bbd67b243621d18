-- Mart after replacing every (dt, merchant_id) that has a fresh soft-mode row (without last_update_ts).
WITH tx AS (
    SELECT * FROM txn_state WHERE event_time >= TIMESTAMPTZ '2025-02-27 12:00:00+00'
), src AS (
    SELECT CAST(tx.event_time AT TIME ZONE 'UTC' AS DATE) AS dt, tx.merchant_id, m.country, m.mcc,
           sum(CASE WHEN tx.status = 'APPROVED' AND tx.op IS DISTINCT FROM 'D' THEN coalesce(tx.amount, 0) ELSE 0 END)::DECIMAL(18,2) AS gross_amount,
           count(*)::BIGINT AS tx_cnt
    FROM tx LEFT JOIN merchant_state m USING (merchant_id) GROUP BY ALL
)
SELECT dt, merchant_id, country, mcc, gross_amount, tx_cnt FROM revenue_mart r
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.dt = r.dt AND s.merchant_id = r.merchant_id)
UNION ALL
SELECT * FROM src
