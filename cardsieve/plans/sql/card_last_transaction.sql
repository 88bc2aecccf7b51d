SELECT card_id, transaction_dt, postcode, amount FROM ledger WHERE status <> 'FRAUD'
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, amount DESC) = 1
