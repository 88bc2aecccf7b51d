WITH queue AS (
    SELECT m.* REPLACE (coalesce(u.score, m.score) AS score), u.delivered_on AS score_date
    FROM scored_messages m JOIN pos_messages r USING (seq)
    LEFT JOIN delivered_scores u
        ON u.member_id = m.holder_id AND u.score IS NOT NULL
            AND u.delivered_on < make_timestamp(epoch_us(arrival_ts))::DATE
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY u.delivered_on DESC, u.score) = 1
)
SELECT seq, card_id, score, score_date, status FROM (${judged_in_turn})
