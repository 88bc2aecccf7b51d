SELECT seq, card_id, amount, postcode, ts, "limit", score, elapsed_seconds, allowance_km, distance_km,
    amount_ok, score_ok, travel_ok, status
FROM verdicts
