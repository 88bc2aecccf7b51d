SELECT date_trunc('month', ts)::DATE AS month, count(*) AS total_rows,
    count(*) - count(DISTINCT (card_id, member_id, amount, postcode, pos_id, transaction_dt, status)) AS repeated_rows,
    count(*) FILTER (card_id IS NULL) AS no_card,
    count(*) FILTER (card_id IS NOT NULL AND listed IS NULL) AS unlisted_card,
    count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) AS bad_amount,
    count(*) FILTER (lat IS NULL) AS unlocated,
    count(*) FILTER (status IS NULL) AS no_status,
    count(*) FILTER (status NOT IN ('GENUINE', 'FRAUD')) AS odd_status
FROM timed_history LEFT JOIN points USING (postcode)
LEFT JOIN (SELECT DISTINCT card_id, true AS listed FROM card_members) USING (card_id)
GROUP BY ALL
