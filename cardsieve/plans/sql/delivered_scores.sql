WITH lines AS (SELECT * FROM score_dump_lines)
SELECT delivered_on, f[1] AS member_id,
    CASE WHEN regexp_full_match(f[2], ' *[+-]?\d+ *') THEN try_cast(f[2] AS INT) END AS score
FROM (${csv_fields}) WHERE f IS NOT NULL AND NOT is_blank
