SELECT pos_id, count(*) AS messages,
    count(*) FILTER (bad_number OR bad_time OR missing_field OR unknown_postcode OR is_future_dated) AS defective,
    count(*) FILTER (bad_number) AS bad_numbers, count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (missing_field) AS missing_fields, count(*) FILTER (unknown_postcode) AS unknown_postcodes,
    count(*) FILTER (is_future_dated) AS future_dated
FROM (
    SELECT pos_id, error = 'bad_number' AS bad_number, ts IS NULL AS bad_time,
        member_id IS NULL OR postcode IS NULL AS missing_field,
        postcode IS NOT NULL AND postcode NOT IN (SELECT postcode FROM points) AS unknown_postcode,
        ts > arrived AS is_future_dated
    FROM message_decode JOIN arrivals USING (seq) WHERE pos_id IS NOT NULL
) GROUP BY pos_id HAVING defective > 0
