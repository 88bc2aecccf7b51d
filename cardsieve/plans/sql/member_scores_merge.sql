WITH chosen AS (
    SELECT member_id, score FROM (SELECT * FROM member_scores UNION ALL BY NAME SELECT * FROM delivered_scores)
    WHERE member_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY delivered_on DESC, score) = 1
)
SELECT member_id, score, previous_score,
    CASE WHEN previous_score > 200 AND score <= 200 THEN 'blocked'
         WHEN previous_score <= 200 AND score > 200 THEN 'cleared' END AS crossing
FROM chosen LEFT JOIN (SELECT member_id, min(score) AS previous_score FROM member_scores GROUP BY ALL) USING (member_id)
