-- Loans that passed both approvals (a NULL flag reads as 0).
SELECT loan_id, account, amount, scheme_id
FROM loans
WHERE coalesce(validated, 0) = 3 AND coalesce(reviewed, 0) = 3
