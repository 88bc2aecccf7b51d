SELECT card_id, count(*) AS declines, min(seq) AS first_seq, sum(amount) AS declined_amount,
    count(*) FILTER (NOT amount_ok) AS amount_failures, count(*) FILTER (NOT score_ok) AS score_failures,
    count(*) FILTER (NOT travel_ok) AS travel_failures, count(*) FILTER (elapsed_seconds < 0) AS late
FROM (SELECT * FROM verdicts QUALIFY bool_and(status = 'FRAUD') OVER (PARTITION BY card_id ORDER BY seq DESC))
GROUP BY card_id HAVING count(*) >= 3
