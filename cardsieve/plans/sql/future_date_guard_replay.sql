WITH queue AS (
    SELECT * REPLACE (CASE WHEN NOT is_future_dated THEN "limit" END AS "limit")
    FROM (SELECT m.*, date_diff('second', arrived, ts) > 300 AS is_future_dated
          FROM scored_messages m JOIN arrivals USING (seq))
)
SELECT seq, v.card_id, v.ts, v.amount, is_future_dated, v.status, g.status AS guarded_status
FROM verdicts v JOIN (${judged_in_turn}) g USING (seq) WHERE v.status <> g.status
