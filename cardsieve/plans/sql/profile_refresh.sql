SELECT rebuilt.*, previous."limit" AS previous_limit
FROM (WITH ledger AS (SELECT * FROM stream_ledger_upsert) ${profile_publish}) rebuilt
LEFT JOIN profile_publish previous USING (card_id)
