WITH lines AS (SELECT * FROM transaction_dump_lines WHERE line_no <> 1)
SELECT delivered_on, f[1] AS card_id, f[2] AS member_id,
    CASE WHEN regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(f[3] AS DOUBLE))
         THEN try_cast(f[3] AS DOUBLE) END AS amount,
    f[4] AS postcode,
    CASE WHEN regexp_full_match(f[5], ' *[+-]?\d+ *') THEN try_cast(f[5] AS BIGINT) END AS pos_id,
    f[6] AS transaction_dt, f[7] AS status
FROM (${csv_fields}) WHERE f IS NOT NULL AND NOT is_blank
