-- Approved loans with scheme, application, product and each summary position.
SELECT l.loan_id, l.account, l.amount, a.branch_id, a.person_id,
       pr.description AS product, s.code AS scheme_label,
       p.rating, p.collector_id, p.advisor_id
FROM loans l
JOIN catalog_codes s ON s.catalog = 'scheme' AND s.id = l.scheme_id
JOIN applications a ON a.application_id = l.application_id
JOIN catalog_codes pr ON pr.catalog = 'product' AND pr.id = a.product_id
JOIN positions p ON p.account = l.account AND p.drawdown_no = -1
WHERE coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
