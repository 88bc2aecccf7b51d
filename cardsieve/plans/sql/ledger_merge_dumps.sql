SELECT * EXCLUDE (details, replaced, original),
    CASE WHEN original IS NULL THEN 'inserted' WHEN original = details THEN 'unchanged' ELSE 'updated' END AS change
FROM ledger_states
QUALIFY row_number() OVER (PARTITION BY card_id, amount, ts ORDER BY delivered_on DESC NULLS LAST) = 1
