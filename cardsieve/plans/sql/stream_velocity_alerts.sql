SELECT card_id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS period_start, count(*) AS transactions,
    sum(amount) AS total_amount, count(DISTINCT pos_id) AS terminals
FROM (SELECT *, unnest([0, 5]) AS back FROM stream_deduplicate) GROUP BY ALL HAVING count(*) >= 4
