SELECT s.seq, s.card_id, s.ts, s.amount, count(*) AS probes, last(p.seq ORDER BY p.ts, p.seq) AS probe_seq
FROM stream_deduplicate s JOIN stream_deduplicate p ON p.card_id = s.card_id
WHERE s.amount >= 100 AND p.amount > 0 AND p.amount <= 2 AND date_diff('second', p.ts, s.ts) BETWEEN 1 AND 600
GROUP BY ALL
