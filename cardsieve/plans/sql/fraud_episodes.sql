WITH marked AS (
    SELECT *, max(ts) FILTER (status <> 'FRAUD') OVER in_order AS good_ts,
        coalesce(lag(status) OVER in_order = 'FRAUD' AND date_diff('second', lag(ts) OVER in_order, ts) <= 86400, false)
            AS continues
    FROM ledger WHERE status IS NOT NULL WINDOW in_order AS (PARTITION BY card_id ORDER BY ts, amount)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY card_id ORDER BY ts, amount) AS episode
    FROM marked WHERE status = 'FRAUD'
)
SELECT card_id, episode::INT AS episode, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transactions,
    sum(amount) AS total_amount, count(DISTINCT pos_id) AS terminals, min(good_ts) AS last_good_ts
FROM numbered GROUP BY ALL
