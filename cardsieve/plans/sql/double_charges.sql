SELECT card_id, ts, amount, pos_id, lag(ts) OVER (PARTITION BY card_id, pos_id, amount ORDER BY ts) AS previous_ts,
    date_diff('second', previous_ts, ts) AS gap_seconds
FROM ledger WHERE amount > 0 AND pos_id IS NOT NULL AND status <> 'FRAUD'
QUALIFY gap_seconds BETWEEN 1 AND 120
