SELECT l.status, l.amount, p."limit", s.score, t.distance_km, t.allowance_km, t.travel_ok
FROM ledger l JOIN point_in_time_limits p USING (card_id, ts, amount)
LEFT JOIN travel_legs t USING (card_id, ts, amount)
LEFT JOIN profile_publish s USING (card_id)
WHERE l.status IN ('GENUINE', 'FRAUD')
