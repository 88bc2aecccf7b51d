SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY fraud_cards DESC, fraud_transactions DESC, pos_id))::INT
        AS position,
    * EXCLUDE (month)
FROM (
    SELECT date_trunc('month', ts)::DATE AS month, pos_id, count(*) AS transactions,
        count(*) FILTER (status = 'FRAUD') AS fraud_transactions,
        count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
        sum(amount) FILTER (status = 'FRAUD') AS fraud_amount
    FROM ledger WHERE pos_id IS NOT NULL GROUP BY ALL HAVING fraud_transactions > 0
) QUALIFY position <= 20
