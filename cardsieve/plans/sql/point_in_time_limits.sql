-- An earlier row is in the basis if fewer than ten accepted rows lie strictly between the two.
WITH counted AS (
    SELECT *, count(*) FILTER (status <> 'FRAUD') OVER (PARTITION BY card_id ORDER BY ts) AS accepted_until,
        accepted_until - count(*) FILTER (status <> 'FRAUD') OVER (PARTITION BY card_id, ts) AS accepted_before
    FROM ledger
), basis AS (
    SELECT card_id, amount, accepted_until + unnest(range(10)) AS accepted_before FROM counted WHERE status <> 'FRAUD'
)
SELECT card_id, r.ts, r.amount, count(b.amount) AS basis_rows, avg(b.amount) + 3 * stddev_pop(b.amount) AS ucl,
    try_cast(trunc(round(ucl, 6)) AS BIGINT) AS "limit"
FROM counted r LEFT JOIN basis b USING (card_id, accepted_before)
GROUP BY card_id, r.ts, r.amount
