-- Every line of every installment of every drawdown.
SELECT d.loan_id, d.drawdown_no, d.status_id, i.installment_id, i.due_date, i.status,
       l.concept_id, l.amount, l.paid
FROM drawdowns d
JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
JOIN installment_lines l ON l.installment_id = i.installment_id
