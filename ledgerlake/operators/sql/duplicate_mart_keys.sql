-- Mart keys (dt, merchant_id) stored more than once.
SELECT dt, merchant_id, count(*)::BIGINT AS rows,
       count(DISTINCT (coalesce(country, chr(0)), coalesce(mcc, chr(0))))::BIGINT AS versions,
       sum(gross_amount)::DECIMAL(28,2) AS gross_amount_sum, sum(tx_cnt)::BIGINT AS tx_cnt_sum
FROM revenue_mart GROUP BY dt, merchant_id HAVING count(*) > 1
