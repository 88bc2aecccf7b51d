WITH time_texts AS (SELECT last_update AS text FROM card_members),
homes AS (
    SELECT card_id, country, city FROM card_members LEFT JOIN (${valid_times}) v ON v.text = last_update
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, country, city) = 1
)
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level, country, city,
    count(*) AS transactions, count(DISTINCT card_id) AS cards,
    count(*) FILTER (status = 'FRAUD') AS fraud_transactions,
    coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount
FROM ledger LEFT JOIN homes USING (card_id) GROUP BY ROLLUP (country, city)
