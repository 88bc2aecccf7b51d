SELECT card_id, average, stddev, ucl, transaction_dt, postcode, amount, coalesce(profile_rows, 0) AS profile_rows, "limit"
FROM card_control_limits
JOIN card_last_transaction USING (card_id)
LEFT JOIN (SELECT card_id, count(*) AS profile_rows, max("limit") AS "limit" FROM card_profile_build GROUP BY ALL) USING (card_id)
