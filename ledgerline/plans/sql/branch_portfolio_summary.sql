-- Per branch: approved loans with an application, their principal and overdue principal at 2026-06-15.
WITH joined AS (
    SELECT d.loan_id, i.due_date, l.concept_id, l.amount - l.paid AS owed
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    WHERE d.status_id IS NOT NULL AND d.status_id <> 0
), aging AS (
    SELECT loan_id,
        coalesce(sum(CASE WHEN concept_id = 47 THEN owed END), 0) AS principal_balance,
        coalesce(sum(CASE WHEN concept_id = 47 AND due_date < DATE '2026-06-15' THEN owed END), 0) AS principal_overdue
    FROM joined GROUP BY loan_id
)
SELECT a.branch_id, count(*) AS loans,
       CAST(sum(coalesce(g.principal_balance, 0)) AS DECIMAL(38, 2)) AS principal_balance,
       CAST(sum(coalesce(g.principal_overdue, 0)) AS DECIMAL(38, 2)) AS principal_overdue,
       count(*) FILTER (WHERE coalesce(g.principal_overdue, 0) > 0) AS overdue_loans
FROM loans l
JOIN applications a ON a.application_id = l.application_id
LEFT JOIN aging g ON g.loan_id = l.loan_id
WHERE coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
GROUP BY a.branch_id
