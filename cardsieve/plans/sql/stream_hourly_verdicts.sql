SELECT date_trunc('hour', ts) AS hour_start, country,
    count(*) FILTER (status = 'GENUINE') AS genuine, count(*) FILTER (status = 'FRAUD') AS fraud,
    coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount,
    count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards
FROM verdicts GROUP BY ALL
