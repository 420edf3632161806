-- Installments without lines.
SELECT installment_id, loan_id, status, due_date
FROM installments i
WHERE NOT EXISTS (SELECT 1 FROM installment_lines l WHERE l.installment_id = i.installment_id)
