SELECT card_id, count(*) AS messages, sum(amount) AS total_amount, min(seq) AS first_seq, max(seq) AS last_seq,
    coalesce(card_id IN (SELECT card_id FROM card_members), false) AS listed
FROM checked_messages WHERE outcome = 'unknown_card' GROUP BY card_id
