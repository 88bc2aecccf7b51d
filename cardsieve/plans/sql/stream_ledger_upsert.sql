SELECT *, NULL::BIGINT AS seq FROM ledger
UNION ALL
SELECT card_id, member_id, amount, postcode,
    CASE WHEN regexp_full_match(pos_id, '[+-]?\d+') THEN try_cast(pos_id AS BIGINT) END, transaction_dt, status, ts, seq
FROM verdicts ANTI JOIN ledger USING (card_id, amount, ts)
