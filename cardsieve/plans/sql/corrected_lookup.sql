WITH ledger AS (SELECT * FROM ledger_merge_dumps),
card_members AS (SELECT * FROM card_members_merge),
member_scores AS (SELECT * FROM member_scores_merge)
${profile_publish}
