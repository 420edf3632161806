-- Position accounts equal to no loan account, flagging those that match once trimmed.
SELECT p.account, count(*) AS row_count,
       EXISTS (SELECT 1 FROM loans l WHERE l.account = trim(p.account)) AS trimmed_match
FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.account = p.account)
GROUP BY p.account
