-- Pairs of new-date and previous-date entries of each approved loan's account.
SELECT l.loan_id, l.account, n.log_id AS new_log_id, n.note AS new_note,
       p.log_id AS previous_log_id, p.note AS previous_note
FROM loans l
LEFT JOIN audit_log n ON n.account = l.account
    AND n.log_type_id = (SELECT id FROM catalog_codes WHERE catalog = 'log_type' AND code = 'CRE_FECHA_NUEVA')
LEFT JOIN audit_log p ON p.account = l.account
    AND p.log_type_id = (SELECT id FROM catalog_codes WHERE catalog = 'log_type' AND code = 'CRE_FECHA_ANTERIOR')
WHERE coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
