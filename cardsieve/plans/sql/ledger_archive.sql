SELECT * EXCLUDE (later), if(ts >= '2024-01-01' OR status <> 'FRAUD' AND later < 10, 'live', 'archive') AS store
FROM (
    SELECT *, count(*) FILTER (status <> 'FRAUD') OVER (
        PARTITION BY card_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS later
    FROM stream_ledger_upsert
)
