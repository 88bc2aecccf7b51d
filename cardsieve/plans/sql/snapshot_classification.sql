SELECT seq, card_id, date_diff('second', start_ts, ts) AS elapsed_seconds, ${great_circle_km} AS distance_km,
    amount < "limit" AS amount_ok, score > 200 AS score_ok, distance_km < trunc(elapsed_seconds / 4) AS travel_ok,
    CASE WHEN amount_ok AND score_ok AND travel_ok THEN 'GENUINE' ELSE 'FRAUD' END AS status
FROM scored_messages m JOIN points a ON a.postcode = m.start_postcode JOIN points b ON b.postcode = m.postcode
