-- A lane is one card under one policy; its messages are judged by turn.
SELECT *, card_id AS lane, seq AS turn, 4 AS seconds_per_km FROM checked_messages WHERE outcome = 'scored'
