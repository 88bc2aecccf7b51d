SELECT topic_partition, date_trunc('hour', arrived) AS arrival_hour, count(*) AS messages,
    count(*) FILTER (delay > 60) AS delayed, count(*) FILTER (delay < 0) AS future_dated,
    count(*) FILTER (ts < latest) AS out_of_order, max(delay) AS max_lag_seconds
FROM (
    SELECT *, date_diff('second', ts, arrived) AS delay, max(ts) OVER (PARTITION BY card_id ORDER BY seq) AS latest
    FROM arrivals JOIN message_decode USING (seq) WHERE error IS NULL
) GROUP BY ALL
