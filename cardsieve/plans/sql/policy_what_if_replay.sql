WITH policies AS (
    SELECT * FROM (VALUES (3), (4)) s(sigmas), (VALUES (200), (300)) f(score_floor),
        (VALUES (2), (4), (8)) p(seconds_per_km)
), queue AS (
    SELECT m.* REPLACE (
            concat_ws('/', card_id, sigmas, score_floor, p.seconds_per_km) AS lane, p.seconds_per_km AS seconds_per_km,
            try_cast(trunc(round(average + sigmas * stddev, 6)) AS BIGINT) AS "limit",
            score::BIGINT - score_floor + 200 AS score),
        sigmas, score_floor
    FROM scored_messages m JOIN card_control_limits USING (card_id), policies p
)
SELECT p.*, count(*) FILTER (j.status = 'GENUINE') AS genuine, count(*) FILTER (j.status = 'FRAUD') AS fraud,
    coalesce(sum(j.amount) FILTER (j.status = 'FRAUD'), 0) AS fraud_amount,
    count(*) FILTER (j.status = 'FRAUD' AND v.status = 'GENUINE') AS newly_declined,
    count(*) FILTER (j.status = 'GENUINE' AND v.status = 'FRAUD') AS newly_accepted
FROM policies p LEFT JOIN (${judged_in_turn}) j USING (sigmas, score_floor, seconds_per_km)
LEFT JOIN verdicts v ON v.seq = j.seq
GROUP BY ALL
