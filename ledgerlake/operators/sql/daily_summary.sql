-- Mart totals per day, newest first.
SELECT dt, sum(gross_amount)::DECIMAL(28,2) AS gross_amount_sum, sum(tx_cnt)::BIGINT AS tx_cnt_sum
FROM revenue_mart GROUP BY dt ORDER BY dt DESC
