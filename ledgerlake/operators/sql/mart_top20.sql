-- Day and merchant of the 20 newest mart rows (rows tied across the 20th place are interchangeable).
SELECT dt, merchant_id FROM revenue_mart ORDER BY dt DESC, merchant_id ASC LIMIT 20
