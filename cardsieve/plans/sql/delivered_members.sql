WITH lines AS (SELECT * FROM member_dump_lines)
SELECT delivered_on, f[1] AS card_id, f[2] AS member_id, f[3] AS joindate, f[4] AS last_update, f[5] AS country,
    f[6] AS city
FROM (${csv_fields}) WHERE f IS NOT NULL AND NOT is_blank
