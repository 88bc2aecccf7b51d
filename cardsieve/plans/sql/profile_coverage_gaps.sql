SELECT * FROM (
    SELECT card_id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM card_members m WHERE m.card_id = c.card_id) THEN 'not_listed'
             WHEN card_id NOT IN (SELECT card_id FROM ledger) THEN 'no_history'
             WHEN card_id NOT IN (SELECT card_id FROM card_last_transaction) THEN 'no_accepted_history'
             WHEN card_id NOT IN (SELECT card_id FROM card_profile_build) THEN 'no_score_row'
             WHEN p.member_id IS NULL THEN 'ambiguous'
             WHEN p.score IS NULL THEN 'null_score'
             WHEN p."limit" IS NULL OR p.postcode IS NULL THEN 'bad_profile'
             WHEN p.postcode NOT IN (SELECT postcode FROM points) THEN 'unlocated' END AS reason,
        (SELECT count(*) FROM ledger l WHERE l.card_id = c.card_id) AS transactions
    FROM (SELECT card_id FROM card_members UNION SELECT card_id FROM card_transactions) c
    LEFT JOIN profile_publish p USING (card_id)
) WHERE card_id IS NOT NULL AND reason IS NOT NULL
