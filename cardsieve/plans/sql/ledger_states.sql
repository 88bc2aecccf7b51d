-- Each transaction's starting row and its row in every delivery, with the details that the row replaced.
WITH time_texts AS (SELECT transaction_dt AS text FROM delivered_transactions),
delivered AS (
    SELECT d.*, ts FROM delivered_transactions d JOIN (${valid_times}) v ON v.text = transaction_dt
    WHERE card_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY card_id, amount, ts, delivered_on ORDER BY status, postcode, pos_id, member_id) = 1
)
SELECT *, to_json([member_id, postcode, pos_id::VARCHAR, status])::VARCHAR AS details,
    lag(details) OVER by_date AS replaced,
    first(CASE WHEN delivered_on IS NULL THEN details END) OVER by_date AS original
FROM (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM delivered)
WINDOW by_date AS (PARTITION BY card_id, amount, ts ORDER BY delivered_on NULLS FIRST)
