SELECT member_id, cards, total_limit,
    coalesce(sum(amount) FILTER (status = 'GENUINE'), 0) AS genuine_amount,
    coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount,
    count(*) FILTER (status = 'FRAUD') AS fraud_transactions,
    count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards
FROM (SELECT member_id, count(*) AS cards, coalesce(sum("limit"), 0)::DOUBLE AS total_limit FROM profile_publish
    GROUP BY ALL)
LEFT JOIN (SELECT holder_id AS member_id, card_id, amount, status FROM verdicts) USING (member_id)
GROUP BY ALL
