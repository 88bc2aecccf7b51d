SELECT card_id, avg(amount) AS average, stddev_pop(amount) AS stddev, avg(amount) + 3 * stddev_pop(amount) AS ucl
FROM (${recent_transactions}) GROUP BY card_id
