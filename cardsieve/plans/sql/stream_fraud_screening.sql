SELECT seq, card_id, member_id, amount, postcode, pos_id, transaction_dt, status FROM verdicts
