-- The first check that each message fails against the lookup, or null.
SELECT m.*,
    CASE WHEN error IS NOT NULL THEN error
         WHEN p.score IS NULL THEN 'unknown_card'
         WHEN p."limit" IS NULL OR p.postcode IS NULL THEN 'bad_profile'
         WHEN m.member_id IS NULL OR m.postcode IS NULL OR m.pos_id IS NULL THEN 'missing_field'
         WHEN m.postcode NOT IN (SELECT postcode FROM points) OR p.postcode NOT IN (SELECT postcode FROM points)
             THEN 'unknown_postcode' END AS rejection,
    p."limit", p.score, p.member_id AS holder_id, p.country, p.postcode AS start_postcode,
    strptime(p.transaction_date, '%d-%m-%Y %H:%M:%S') AS start_ts
FROM message_decode m LEFT JOIN profile_publish p USING (card_id)
