-- Distinct pending installments fallen due before 2026-06-15 per loan with joined lines.
SELECT d.loan_id,
       CAST(count(DISTINCT CASE WHEN i.status = 'PEND' AND i.due_date < DATE '2026-06-15' THEN i.installment_id END) AS BIGINT)
           AS overdue_installments
FROM drawdowns d
JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
JOIN installment_lines l ON l.installment_id = i.installment_id
WHERE d.status_id IS NOT NULL AND d.status_id <> 0
GROUP BY d.loan_id
