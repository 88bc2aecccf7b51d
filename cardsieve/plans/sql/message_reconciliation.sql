SELECT arrived::DATE AS arrival_date,
    CASE WHEN c.outcome <> 'scored' THEN c.outcome WHEN l.ts IS NOT NULL THEN 'already_in_ledger'
         ELSE 'stored_' || lower(v.status) END AS disposition,
    count(*) AS messages, sum(c.amount) AS total_amount
FROM checked_messages c JOIN arrivals USING (seq) LEFT JOIN verdicts v USING (seq)
LEFT JOIN ledger l ON l.card_id = c.card_id AND l.amount = c.amount AND l.ts = c.ts
GROUP BY ALL
