SELECT seq, card_id, amount, member_id AS claimed_member_id, list_min(holders) AS holder_id,
    coalesce(member_id IN (SELECT member_id FROM card_members), false) AS claimed_is_known
FROM stream_deduplicate
JOIN (SELECT card_id, list(member_id) AS holders FROM card_members WHERE member_id IS NOT NULL
    GROUP BY ALL) USING (card_id)
WHERE NOT list_contains(holders, member_id)
