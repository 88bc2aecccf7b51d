WITH time_texts AS (SELECT transaction_dt AS text FROM delivered_transactions),
entries AS (
    SELECT delivered_on, 'line' AS kind FROM transaction_dump_lines
    UNION ALL
    SELECT delivered_on, CASE WHEN card_id IS NULL OR amount IS NULL OR ts IS NULL THEN 'unkeyed' ELSE 'keyed' END
    FROM delivered_transactions LEFT JOIN (${valid_times}) v ON v.text = transaction_dt
    UNION ALL
    SELECT delivered_on, CASE WHEN replaced IS NULL THEN 'new' WHEN replaced = details THEN 'same' ELSE 'other' END
    FROM ledger_states WHERE delivered_on IS NOT NULL
)
SELECT delivered_on, count(*) FILTER (kind IN ('keyed', 'unkeyed')) AS parsed,
    count(*) FILTER (kind = 'unkeyed') AS unkeyed,
    count(*) FILTER (kind = 'keyed') - count(*) FILTER (kind IN ('new', 'same', 'other')) AS collapsed,
    count(*) FILTER (kind = 'new') AS inserted, count(*) FILTER (kind = 'other') AS updated,
    count(*) FILTER (kind = 'same') AS unchanged
FROM entries GROUP BY ALL
