SELECT card_id, ts, amount, postcode,
    (rank() OVER (PARTITION BY card_id ORDER BY ts DESC))::INT AS recency_rank,
    (row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, amount DESC))::INT AS recency_number
FROM ledger WHERE status <> 'FRAUD'
QUALIFY recency_rank <= 10
