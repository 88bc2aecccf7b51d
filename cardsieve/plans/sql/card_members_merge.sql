WITH candidates AS (SELECT * FROM card_members UNION ALL BY NAME SELECT * FROM delivered_members),
time_texts AS (SELECT last_update AS text FROM candidates),
chosen AS (
    SELECT c.* EXCLUDE (delivered_on) FROM candidates c LEFT JOIN (${valid_times}) v ON v.text = last_update
    WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY card_id ORDER BY ts DESC, delivered_on DESC, member_id, joindate, last_update, country, city) = 1
)
SELECT *, 'unchanged' AS change FROM (SELECT * FROM chosen INTERSECT SELECT * FROM card_members)
UNION ALL
SELECT *, CASE WHEN card_id IN (SELECT card_id FROM card_members) THEN 'updated' ELSE 'inserted' END
FROM (SELECT * FROM chosen EXCEPT SELECT * FROM card_members)
