WITH queue AS (SELECT * REPLACE (ts AS turn) FROM scored_messages)
SELECT seq, v.card_id, v.ts, v.amount, v.status AS arrival_status, e.status AS event_status
FROM verdicts v JOIN (${judged_in_turn}) e USING (seq) WHERE v.status <> e.status
