SELECT seq, o.card_id, o.result AS old_result, n.result AS new_result
FROM message_results o
JOIN (WITH profile_publish AS (SELECT * FROM corrected_lookup) SELECT * FROM (${message_results})) n USING (seq)
WHERE o.result <> n.result
