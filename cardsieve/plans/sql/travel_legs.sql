WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ts, amount) AS n FROM ledger)
SELECT r.card_id, r.ts, r.amount, o.postcode AS from_postcode, r.postcode AS to_postcode,
    date_diff('second', o.ts, r.ts) AS elapsed_seconds, elapsed_seconds // 4 AS allowance_km,
    ${great_circle_km} AS distance_km, distance_km < allowance_km AS travel_ok
FROM numbered r ASOF JOIN (SELECT * FROM numbered WHERE status <> 'FRAUD') o ON o.card_id = r.card_id AND o.n < r.n
LEFT JOIN points a ON a.postcode = o.postcode LEFT JOIN points b ON b.postcode = r.postcode
