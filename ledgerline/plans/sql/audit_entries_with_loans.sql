-- Audit entries with their account's loan, its branch and product, and its age at that moment.
SELECT g.log_id, g.log_type_id, g.account, g.created_at, l.loan_id, a.branch_id, a.product_id,
       datediff('day', l.contract_date, CAST(g.created_at AS DATE)) AS loan_age_days
FROM audit_log g
LEFT JOIN loans l ON l.account = g.account
LEFT JOIN applications a ON a.application_id = l.application_id
