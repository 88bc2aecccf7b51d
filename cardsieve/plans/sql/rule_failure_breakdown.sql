SELECT ts::DATE AS day, amount_ok, score_ok, travel_ok, count(*) AS transactions, count(DISTINCT card_id) AS cards,
    sum(amount) AS total_amount, count(*) / sum(count(*)) OVER (PARTITION BY ts::DATE) AS day_share
FROM verdicts GROUP BY ts::DATE, amount_ok, score_ok, travel_ok
