SELECT pos_id, count(DISTINCT card_id) AS visitors, count(DISTINCT card_id) FILTER (exposed) AS victims,
    victims / visitors AS victim_share, min(ts) FILTER (exposed) AS first_exposure,
    max(ts) FILTER (exposed) AS last_exposure
FROM (
    SELECT *, date_diff('second', ts, min(ts) FILTER (status = 'FRAUD') OVER (PARTITION BY card_id))
        BETWEEN 1 AND 30 * 86400 AS exposed
    FROM ledger
)
WHERE pos_id IS NOT NULL AND status <> 'FRAUD' GROUP BY pos_id HAVING victims >= 2
