WITH swap AS (SELECT min(seq) AS seq FROM pos_messages WHERE arrival_ts >= TIMESTAMPTZ '2024-07-24 00:00:00+00'),
in_force AS (
    SELECT *, 1 AS lookup_version FROM message_checks WHERE coalesce(seq < (SELECT seq FROM swap), true)
    UNION ALL
    SELECT *, 2 FROM (WITH profile_publish AS (SELECT * FROM corrected_lookup) ${message_checks})
    WHERE seq >= (SELECT seq FROM swap)
), queue AS (
    SELECT *, card_id AS lane, seq AS turn, 4 AS seconds_per_km FROM in_force WHERE rejection IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY card_id, amount, ts)
)
SELECT seq, card_id, lookup_version, "limit", score, status FROM (${judged_in_turn})
