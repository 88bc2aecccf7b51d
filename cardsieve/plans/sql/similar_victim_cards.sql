WITH sets AS (SELECT *, count(*) OVER (PARTITION BY card_id) AS size FROM fraud_links QUALIFY size >= 3)
SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS shared_terminals,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.pos_id = b.pos_id AND a.card_id < b.card_id
GROUP BY a.card_id, b.card_id, a.size, b.size HAVING jaccard >= 0.5
