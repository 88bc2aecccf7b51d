WITH queue AS (SELECT * FROM scored_messages) SELECT * FROM (${judged_in_turn})
