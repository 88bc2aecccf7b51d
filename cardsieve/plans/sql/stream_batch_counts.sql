SELECT arrived AS batch_start, count(*) AS received,
    count(*) FILTER (outcome IN ('scored', 'duplicate', 'unknown_card')) AS processed
FROM arrivals JOIN message_outcomes USING (seq) GROUP BY ALL
