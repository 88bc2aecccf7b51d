SELECT *, 'unchanged' AS change FROM (SELECT * FROM corrected_lookup INTERSECT SELECT * FROM profile_publish)
UNION ALL
SELECT *, CASE WHEN card_id IN (SELECT card_id FROM profile_publish) THEN 'changed' ELSE 'added' END
FROM (SELECT * FROM corrected_lookup EXCEPT SELECT * FROM profile_publish)
