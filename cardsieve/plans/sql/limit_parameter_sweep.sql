WITH grid AS (SELECT * FROM (VALUES (5), (10), (20), (50)) lengths(n), (VALUES (1), (2), (3), (4)) multiples(k)),
ranked AS (
    SELECT card_id, amount, rank() OVER (PARTITION BY card_id ORDER BY ts DESC) AS recency
    FROM ledger WHERE status <> 'FRAUD' AND ts < DATE '2024-05-01'
), limits AS (
    SELECT card_id, n, k, trunc(round(avg(amount) + k * stddev_pop(amount), 6)) AS cap
    FROM ranked JOIN grid ON recency <= n GROUP BY card_id, n, k
), tests AS (SELECT n, k, status, amount < cap AS passes FROM ledger JOIN limits USING (card_id)
    WHERE ts >= DATE '2024-05-01')
SELECT n, k, count(*) FILTER (status = 'FRAUD' AND NOT passes) AS fraud_caught,
    count(*) FILTER (status = 'FRAUD' AND passes) AS fraud_missed,
    count(*) FILTER (status = 'GENUINE' AND NOT passes) AS genuine_declined,
    count(*) FILTER (status = 'GENUINE' AND passes) AS genuine_passed
FROM grid LEFT JOIN tests USING (n, k) GROUP BY ALL
