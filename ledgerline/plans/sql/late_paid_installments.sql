-- Per loan: installments paid after their due date and the longest delay.
SELECT loan_id, count(*) AS late_installments, CAST(max(paid_date - due_date) AS BIGINT) AS max_delay_days
FROM installments
WHERE status = 'PAG' AND paid_date IS NOT NULL AND due_date IS NOT NULL AND paid_date > due_date
GROUP BY loan_id
