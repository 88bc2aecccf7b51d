SELECT * FROM timed_history
WHERE card_id IS NOT NULL AND isfinite(amount) AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id, amount, ts ORDER BY status, postcode, pos_id, member_id) = 1
