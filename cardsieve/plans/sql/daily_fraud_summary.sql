SELECT *, sum(fraud_transactions) OVER past_week / sum(transactions) OVER past_week AS fraud_rate_7d
FROM (
    SELECT ts::DATE AS day, count(*) AS transactions, count(DISTINCT card_id) AS cards, sum(amount) AS total_amount,
        count(*) FILTER (status = 'FRAUD') AS fraud_transactions,
        coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount
    FROM ledger GROUP BY ALL
)
WINDOW past_week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
