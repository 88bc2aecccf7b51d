WITH checked_messages AS (${checked_messages}), queue AS (${scored_messages})
SELECT seq, c.card_id, coalesce(status, c.outcome) AS result
FROM checked_messages c LEFT JOIN (${judged_in_turn}) USING (seq)
