SELECT (ceil(score / 100) * 100)::BIGINT AS band_top, count(DISTINCT member_id) AS members, count(*) AS transactions,
    count(*) FILTER (status = 'FRAUD') AS fraud_transactions, fraud_transactions / transactions AS fraud_rate
FROM ledger LEFT JOIN (SELECT member_id, min(score) AS score FROM member_scores GROUP BY ALL) USING (member_id)
GROUP BY band_top
