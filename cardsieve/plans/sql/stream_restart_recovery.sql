SELECT p.card_id, count(*) FILTER (status = 'GENUINE') AS genuine, count(*) FILTER (status = 'FRAUD') AS fraud,
    count(*) FILTER (o.outcome <> 'scored') AS set_aside, max(v.seq) AS last_seq, p.postcode, p.transaction_date
FROM stream_profile_write_back p
LEFT JOIN message_outcomes o ON o.card_id = p.card_id
LEFT JOIN verdicts v ON v.seq = o.seq
GROUP BY ALL
