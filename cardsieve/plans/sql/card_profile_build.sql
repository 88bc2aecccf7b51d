SELECT card_id, member_id, joindate AS joining_date, last_update AS purchase_date, country, city,
    try_cast(trunc(amount) AS BIGINT) AS amount, postcode, transaction_dt AS transaction_date,
    try_cast(trunc(round(ucl, 6)) AS BIGINT) AS "limit", score
FROM card_members
JOIN (${card_last_transaction}) USING (card_id)
JOIN (${card_control_limits}) USING (card_id)
JOIN member_scores USING (member_id)
