WITH areas AS MATERIALIZED (
    SELECT a.postcode AS centre, b.postcode FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
    WHERE ${great_circle_km} <= 25
)
SELECT centre AS postcode, count(DISTINCT areas.postcode) AS area_postcodes, count(ts) AS transactions,
    count(*) FILTER (status = 'FRAUD') AS fraud_transactions,
    count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
    fraud_transactions / nullif(transactions, 0) AS fraud_rate
FROM areas LEFT JOIN ledger USING (postcode) GROUP BY centre
