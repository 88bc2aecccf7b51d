SELECT *, coalesce(rejection, CASE WHEN seq = min(seq) OVER (PARTITION BY card_id, amount, ts, rejection)
                                   THEN 'scored' ELSE 'duplicate' END) AS outcome
FROM (${message_checks})
