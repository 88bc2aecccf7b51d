SELECT seq, topic_partition, arrived AS batch_start,
    row_number() OVER (PARTITION BY topic_partition ORDER BY seq) AS running_number,
    row_number() OVER (PARTITION BY topic_partition, arrived ORDER BY seq) AS number_in_batch
FROM arrivals JOIN message_outcomes USING (seq) WHERE outcome IN ('scored', 'duplicate', 'unknown_card')
