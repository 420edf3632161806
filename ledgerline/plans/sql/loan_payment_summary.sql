-- Paid installments and latest payment date per loan.
SELECT loan_id, count(*) AS payments, max(paid_date) AS last_payment
FROM installments
WHERE status = 'PAG'
GROUP BY loan_id
