SELECT p.* REPLACE (coalesce(v.postcode, p.postcode) AS postcode,
                    coalesce(v.transaction_dt, p.transaction_date) AS transaction_date)
FROM profile_publish p LEFT JOIN (
    SELECT * FROM verdicts WHERE status = 'GENUINE' QUALIFY seq = max(seq) OVER (PARTITION BY card_id)
) v USING (card_id)
