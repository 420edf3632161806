-- Clamped days overdue and supplier label per position and loan of the same account.
SELECT l.loan_id, p.account, p.drawdown_no,
       CASE WHEN p.days_overdue < 0 THEN 0 ELSE p.days_overdue END AS days_overdue,
       CASE WHEN l.scheme_id = 3 THEN 'PROV' ELSE '' END AS supplier_flag
FROM positions p JOIN loans l ON l.account = p.account
