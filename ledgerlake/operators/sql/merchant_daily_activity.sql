-- Per UTC day and merchant: live transactions, approved revenue and the merchant's share of the day.
WITH per AS (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS dt, merchant_id,
           count(*)::BIGINT AS tx_cnt,
           sum(CASE WHEN status = 'APPROVED' THEN coalesce(amount, 0) ELSE 0 END)::DECIMAL(28,2) AS gross_amount
    FROM txn_state
    WHERE op IS DISTINCT FROM 'D'
    GROUP BY ALL
), day AS (
    SELECT dt, sum(tx_cnt)::BIGINT AS day_tx_cnt, sum(gross_amount)::DECIMAL(28,2) AS day_gross_amount
    FROM per GROUP BY dt
)
SELECT per.dt, per.merchant_id, per.tx_cnt, day.day_tx_cnt,
       per.tx_cnt::DOUBLE / day.day_tx_cnt::DOUBLE AS tx_share,
       per.gross_amount, day.day_gross_amount,
       CASE WHEN day.day_gross_amount <> 0
            THEN per.gross_amount::DOUBLE / day.day_gross_amount::DOUBLE END AS revenue_share
FROM per JOIN day ON per.dt IS NOT DISTINCT FROM day.dt
