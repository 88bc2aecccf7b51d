WITH queue AS (
    SELECT * REPLACE (ts - to_hours(CASE WHEN hour(ts) = 12 THEN 12 ELSE 0 END) AS ts,
                      start_ts - to_hours(CASE WHEN hour(start_ts) = 12 THEN 12 ELSE 0 END) AS start_ts)
    FROM scored_messages
)
SELECT seq, v.card_id, v.ts, legacy.ts AS legacy_ts, v.status, legacy.status AS legacy_status
FROM verdicts v JOIN (${judged_in_turn}) legacy USING (seq)
