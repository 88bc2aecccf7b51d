WITH lines AS (
    SELECT 'transactions' AS feed, 7 AS expected, * FROM transaction_dump_lines
    UNION ALL SELECT 'members', 6, * FROM member_dump_lines
    UNION ALL SELECT 'scores', 2, * FROM score_dump_lines
), kinds AS (
    SELECT feed, file_name,
        CASE WHEN feed = 'transactions' AND line_no = 1 THEN 'header' WHEN is_blank THEN 'blank'
             WHEN f IS NULL THEN 'bad' WHEN len(f) < expected THEN 'short' WHEN len(f) > expected THEN 'long'
             ELSE 'sound' END AS kind
    FROM (${csv_fields})
)
SELECT feed, file_name, count(*) AS total_lines,
    count(*) FILTER (kind = 'header') AS header_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'bad') AS badly_quoted, count(*) FILTER (kind = 'short') AS too_few_fields,
    count(*) FILTER (kind = 'long') AS too_many_fields, count(*) FILTER (kind = 'sound') AS well_formed
FROM kinds GROUP BY ALL
