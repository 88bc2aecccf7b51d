SELECT card_id, pos_id, sum(amount) AS amount FROM ledger WHERE status = 'FRAUD' AND pos_id IS NOT NULL GROUP BY ALL
