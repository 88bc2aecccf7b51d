SELECT * FROM (SELECT DISTINCT * FROM (${card_profile_build})) QUALIFY count(*) OVER (PARTITION BY card_id) = 1
