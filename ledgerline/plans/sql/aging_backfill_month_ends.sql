-- Aging sums per loan at each month end of January to June 2026.
WITH joined AS (
    SELECT d.loan_id, i.due_date, l.concept_id, l.amount - l.paid AS owed
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    WHERE d.status_id IS NOT NULL AND d.status_id <> 0
), cutoffs AS (
    SELECT * FROM (VALUES (DATE '2026-01-31'), (DATE '2026-02-28'), (DATE '2026-03-31'),
                          (DATE '2026-04-30'), (DATE '2026-05-31'), (DATE '2026-06-30')) AS c(as_of)
)
SELECT
    c.as_of, j.loan_id,
    CAST(coalesce(sum(CASE WHEN concept_id = 47 THEN owed END), 0) AS DECIMAL(38, 2)) AS principal_balance,
    CAST(coalesce(sum(CASE WHEN concept_id IN (48, 49) THEN owed END), 0) AS DECIMAL(38, 2)) AS interest_balance,
    CAST(coalesce(sum(CASE WHEN concept_id = 47 AND due_date >= c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS principal_current,
    CAST(coalesce(sum(CASE WHEN concept_id IN (48, 49) AND due_date >= c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS interest_current,
    CAST(coalesce(sum(CASE WHEN concept_id = 47 AND due_date < c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS principal_overdue,
    CAST(coalesce(sum(CASE WHEN concept_id IN (48, 49) AND due_date < c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS interest_overdue,
    CAST(coalesce(sum(CASE WHEN concept_id IN (141, 142) THEN owed END), 0) AS DECIMAL(38, 2)) AS informative_arrears,
    CAST(coalesce(sum(CASE WHEN concept_id IN (50, 51) THEN owed END), 0) AS DECIMAL(38, 2)) AS default_interest,
    CAST(coalesce(sum(CASE WHEN concept_id IN (206, 207) AND due_date < c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS missed_payment_fees,
    CAST(coalesce(sum(CASE WHEN concept_id IN (204, 205) AND due_date < c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS late_payment_fees
FROM joined j CROSS JOIN cutoffs c
GROUP BY c.as_of, j.loan_id
