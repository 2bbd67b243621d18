-- Mart rows whose country or mcc differ from the live merchant's current attributes.
SELECT r.dt, r.merchant_id, r.country, r.mcc, m.country AS current_country, m.mcc AS current_mcc
FROM revenue_mart r JOIN merchant_state m ON m.merchant_id = r.merchant_id AND m.op IS DISTINCT FROM 'D'
WHERE r.country IS DISTINCT FROM m.country OR r.mcc IS DISTINCT FROM m.mcc
