SELECT seq, card_id, member_id, amount, postcode, pos_id, ts FROM message_decode WHERE error IS NULL
QUALIFY seq = min(seq) OVER (PARTITION BY card_id, amount, ts)
