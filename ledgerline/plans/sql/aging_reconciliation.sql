-- Loans whose current plus overdue sums differ from the totals at 2026-06-15.
WITH joined AS (
    SELECT d.loan_id, i.due_date, l.concept_id, l.amount - l.paid AS owed
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    WHERE d.status_id IS NOT NULL AND d.status_id <> 0
), sums AS (
    SELECT loan_id,
        coalesce(sum(CASE WHEN concept_id = 47 THEN owed END), 0) AS pb,
        coalesce(sum(CASE WHEN concept_id = 47 AND due_date >= DATE '2026-06-15' THEN owed END), 0) AS pc,
        coalesce(sum(CASE WHEN concept_id = 47 AND due_date < DATE '2026-06-15' THEN owed END), 0) AS po,
        coalesce(sum(CASE WHEN concept_id IN (48, 49) THEN owed END), 0) AS ib,
        coalesce(sum(CASE WHEN concept_id IN (48, 49) AND due_date >= DATE '2026-06-15' THEN owed END), 0) AS ic,
        coalesce(sum(CASE WHEN concept_id IN (48, 49) AND due_date < DATE '2026-06-15' THEN owed END), 0) AS io
    FROM joined GROUP BY loan_id
)
SELECT loan_id, CAST(pb - pc - po AS DECIMAL(38, 2)) AS principal_gap, CAST(ib - ic - io AS DECIMAL(38, 2)) AS interest_gap
FROM sums
WHERE pb - pc - po <> 0 OR ib - ic - io <> 0
