SELECT seq, card_id, ts, -elapsed_seconds AS seconds_late,
    max(seq) FILTER (status = 'GENUINE') OVER (PARTITION BY card_id ORDER BY seq) AS overtaken_by,
    amount_ok AND score_ok AS otherwise_ok
FROM verdicts QUALIFY elapsed_seconds < 0
