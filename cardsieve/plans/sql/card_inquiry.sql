SELECT asked.card_id, card.card_id IS NOT NULL AS in_lookup, "limit", score, card.postcode AS last_postcode,
       transaction_date AS last_transaction_date, ts, entry.amount, entry.postcode, pos_id, status, seq
FROM (SELECT card_id FROM blocked_cards UNION SELECT card_id FROM unknown_cards) asked
LEFT JOIN stream_profile_write_back card ON card.card_id = asked.card_id
LEFT JOIN stream_ledger_upsert entry ON entry.card_id = asked.card_id
