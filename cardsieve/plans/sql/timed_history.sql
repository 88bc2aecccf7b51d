WITH time_texts AS (SELECT transaction_dt AS text FROM card_transactions)
SELECT h.*, v.ts FROM card_transactions h LEFT JOIN (${valid_times}) v ON v.text = h.transaction_dt
