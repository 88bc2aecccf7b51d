-- The verdicts of the messages in table "queue", which has the columns of scored_messages.
WITH RECURSIVE
numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY lane ORDER BY turn, seq) AS n FROM queue),
walk AS (
    SELECT DISTINCT lane, 0::BIGINT AS n, NULL::VARCHAR AS at_postcode, NULL::TIMESTAMP AS at_ts,
        NULL::BIGINT AS elapsed_seconds, NULL::DOUBLE AS distance_km, false AS moves
    FROM numbered
    UNION ALL
    SELECT lane, n, CASE WHEN moves THEN postcode ELSE at_postcode END, CASE WHEN moves THEN ts ELSE at_ts END,
        elapsed, km, moves
    FROM (
        SELECT m.lane, m.n, m.postcode, m.ts, w.at_postcode, w.at_ts,
            date_diff('second', greatest(w.at_ts, m.start_ts), m.ts) AS elapsed,
            ${great_circle_km} AS km,
            coalesce(m.amount < m."limit", false) AND m.score > 200 AND km < trunc(elapsed / seconds_per_km) AS moves
        FROM walk w
        JOIN numbered m ON m.lane = w.lane AND m.n = w.n + 1
        JOIN points a ON a.postcode = CASE WHEN w.at_ts >= m.start_ts THEN w.at_postcode ELSE m.start_postcode END
        JOIN points b ON b.postcode = m.postcode
    )
)
SELECT numbered.*, elapsed_seconds, trunc(elapsed_seconds / seconds_per_km)::BIGINT AS allowance_km, distance_km,
    amount < "limit" AS amount_ok, score > 200 AS score_ok, distance_km < allowance_km AS travel_ok,
    CASE WHEN moves THEN 'GENUINE' ELSE 'FRAUD' END AS status
FROM numbered JOIN walk USING (lane, n)
