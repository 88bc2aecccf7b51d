SELECT card_id, ts, amount, count(*) OVER past_hour AS count_1h, count(*) OVER past_day AS count_24h,
    sum(greatest(amount, 0)) OVER past_hour AS spend_1h, sum(greatest(amount, 0)) OVER past_day AS spend_24h,
    date_diff('second', max(ts) OVER earlier, ts) AS idle_seconds
FROM ledger
WINDOW past_hour AS (PARTITION BY card_id ORDER BY ts RANGE INTERVAL 3599 SECOND PRECEDING),
    past_day AS (PARTITION BY card_id ORDER BY ts RANGE INTERVAL 86399 SECOND PRECEDING),
    earlier AS (PARTITION BY card_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
