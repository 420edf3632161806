-- Earliest due date on or after 2026-06-15 per loan with joined lines.
SELECT d.loan_id, min(CASE WHEN i.due_date >= DATE '2026-06-15' THEN i.due_date END) AS next_due_date
FROM drawdowns d
JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
JOIN installment_lines l ON l.installment_id = i.installment_id
WHERE d.status_id IS NOT NULL AND d.status_id <> 0
GROUP BY d.loan_id
