-- DuckDB's JSON parser is laxer than the job's: it allows NaN and trailing commas,
-- and a repeated name's first value wins.
WITH objects AS (
    SELECT seq, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM pos_messages
), texts AS (
    SELECT seq, object, object ->> 'card_id' AS card_id, object ->> 'member_id' AS member_id,
        object ->> 'amount' AS number, object ->> 'postcode' AS postcode, object ->> 'pos_id' AS pos_id,
        object ->> 'transaction_dt' AS transaction_dt
    FROM objects
), time_texts AS (SELECT transaction_dt AS text FROM texts)
SELECT seq, card_id, member_id,
    CASE WHEN regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(number AS DOUBLE))
         THEN try_cast(number AS DOUBLE) END AS amount,
    postcode, pos_id, transaction_dt, ts,
    CASE WHEN object IS NULL THEN 'bad_json'
         WHEN amount IS NULL OR try_cast(card_id AS BIGINT) IS NULL OR NOT regexp_full_match(card_id, '[+-]?\d+')
             THEN 'bad_number'
         WHEN ts IS NULL THEN 'bad_time' END AS error
FROM texts LEFT JOIN (${valid_times}) v ON v.text = transaction_dt
