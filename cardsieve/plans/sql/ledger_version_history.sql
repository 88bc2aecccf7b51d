SELECT card_id, amount, ts, (row_number() OVER by_date)::INT AS version, member_id, postcode, pos_id, status,
    delivered_on AS valid_from, lead(delivered_on) OVER by_date AS valid_to
FROM ledger_states WHERE details IS DISTINCT FROM replaced
WINDOW by_date AS (PARTITION BY card_id, amount, ts ORDER BY delivered_on NULLS FIRST)
QUALIFY count(*) OVER (PARTITION BY card_id, amount, ts) > 1
