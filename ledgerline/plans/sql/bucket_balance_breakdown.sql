-- Staff, approved loans and principal at 2026-06-15 per advisor and collector bucket scale.
WITH aging AS (
    SELECT d.loan_id, sum(l.amount - l.paid) AS balance,
        sum(CASE WHEN i.due_date < DATE '2026-06-15' THEN l.amount - l.paid END) AS overdue
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    WHERE d.status_id <> 0 AND l.concept_id = 47
    GROUP BY d.loan_id
), holders AS (
    SELECT DISTINCT b.code AS owner, b.id AS scale, s.employee_id
    FROM catalog_codes b
    JOIN staff_buckets s ON s.scale = b.id
    JOIN catalog_codes r ON r.catalog = 'role' AND r.id = s.role_id AND r.code = b.code
    WHERE b.catalog = 'bucket' AND b.code IN ('ASESOR', 'GESTOR')
), approved AS (
    SELECT DISTINCT loan_id, account FROM loans WHERE validated = 3 AND reviewed = 3
), held AS (
    SELECT DISTINCT h.owner, h.scale, a.loan_id
    FROM approved a JOIN positions p ON p.account = a.account AND p.drawdown_no = -1
    JOIN holders h ON h.employee_id = CASE h.owner WHEN 'ASESOR' THEN p.advisor_id ELSE p.collector_id END
    UNION ALL
    SELECT o.owner, NULL, a.loan_id
    FROM approved a CROSS JOIN (VALUES ('ASESOR'), ('GESTOR')) o(owner)
    WHERE NOT EXISTS (
        SELECT 1 FROM positions p JOIN holders h
            ON h.employee_id = CASE h.owner WHEN 'ASESOR' THEN p.advisor_id ELSE p.collector_id END
        WHERE p.account = a.account AND p.drawdown_no = -1 AND h.owner = o.owner)
), buckets AS (
    SELECT DISTINCT code AS owner, id AS scale FROM catalog_codes
    WHERE catalog = 'bucket' AND code IN ('ASESOR', 'GESTOR')
    UNION ALL VALUES ('ASESOR', NULL), ('GESTOR', NULL)
)
SELECT b.owner, b.scale,
    (SELECT count(*) FROM holders h WHERE h.owner = b.owner AND h.scale = b.scale) AS staff,
    count(held.loan_id) AS loans,
    CAST(coalesce(sum(aging.balance), 0) AS DECIMAL(38, 2)) AS principal_balance,
    CAST(coalesce(sum(aging.overdue), 0) AS DECIMAL(38, 2)) AS principal_overdue
FROM buckets b
LEFT JOIN held ON held.owner = b.owner AND held.scale IS NOT DISTINCT FROM b.scale
LEFT JOIN aging ON aging.loan_id = held.loan_id
GROUP BY b.owner, b.scale
