SELECT seq, card_id, outcome FROM checked_messages
