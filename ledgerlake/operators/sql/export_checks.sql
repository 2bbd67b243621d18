-- The three run checks as rows.
SELECT 'transactions_cnt' AS "check", NULL::DATE AS dt, NULL::DECIMAL(28,2) AS gross_amount_sum,
       count(*)::BIGINT AS cnt FROM txn_state
UNION ALL
SELECT 'merchants_cnt', NULL, NULL, count(*)::BIGINT FROM merchant_state
UNION ALL
SELECT 'dm_dt_summary', dt, sum(gross_amount)::DECIMAL(28,2), sum(tx_cnt)::BIGINT FROM revenue_mart GROUP BY dt
