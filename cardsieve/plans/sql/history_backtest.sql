SELECT status, amount_ok, score_ok, travel_ok,
    CASE WHEN NOT amount_ok OR NOT score_ok OR NOT travel_ok THEN 'FRAUD'
         WHEN amount_ok AND score_ok AND travel_ok THEN 'GENUINE' END AS predicted,
    count(*) AS transactions, sum(amount) AS total_amount
FROM (SELECT *, amount < "limit" AS amount_ok, score > 200 AS score_ok FROM rule_evidence) GROUP BY ALL
