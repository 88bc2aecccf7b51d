SELECT arrived AS batch_start, (row_number() OVER (PARTITION BY arrived ORDER BY seq))::INT AS position, seq, payload
FROM arrivals QUALIFY position <= 10
