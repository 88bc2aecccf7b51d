-- The lines of table "lines", each with its list of fields f; null if the line is badly quoted.
SELECT *, trim(line_text, ' ') = '' AS is_blank,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS f
FROM lines
