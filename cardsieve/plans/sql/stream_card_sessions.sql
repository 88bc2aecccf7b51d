WITH gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY card_id ORDER BY ts), ts) AS gap FROM stream_deduplicate
), numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY card_id ORDER BY ts) AS burst FROM gaps)
SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transactions, sum(amount) AS total_amount,
    count(DISTINCT postcode) AS places
FROM numbered GROUP BY card_id, burst
