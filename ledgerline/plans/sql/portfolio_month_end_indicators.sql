-- Per month end of January to June 2026: loans with principal, loans overdue, principal,
-- overdue principal and the overdue share.
WITH joined AS (
    SELECT d.loan_id, i.due_date, l.concept_id, l.amount - l.paid AS owed
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    WHERE d.status_id IS NOT NULL AND d.status_id <> 0
), cutoffs AS (
    SELECT * FROM (VALUES (DATE '2026-01-31'), (DATE '2026-02-28'), (DATE '2026-03-31'),
                          (DATE '2026-04-30'), (DATE '2026-05-31'), (DATE '2026-06-30')) AS c(as_of)
), per_loan AS (
    SELECT c.as_of, j.loan_id,
           CAST(coalesce(sum(CASE WHEN concept_id = 47 THEN owed END), 0) AS DECIMAL(38, 2)) AS pb,
           CAST(coalesce(sum(CASE WHEN concept_id = 47 AND due_date < c.as_of THEN owed END), 0) AS DECIMAL(38, 2)) AS po
    FROM joined j CROSS JOIN cutoffs c
    GROUP BY c.as_of, j.loan_id
), agg AS (
    SELECT as_of,
           count(*) FILTER (WHERE pb <> 0) AS loans_with_principal,
           count(*) FILTER (WHERE po > 0) AS loans_overdue,
           CAST(sum(pb) AS DECIMAL(38, 2)) AS principal_balance,
           CAST(sum(po) AS DECIMAL(38, 2)) AS principal_overdue
    FROM per_loan GROUP BY as_of
)
SELECT *, CASE WHEN principal_balance <> 0
               THEN round(CAST(principal_overdue AS DOUBLE) / CAST(principal_balance AS DOUBLE), 6) END AS overdue_share
FROM agg
