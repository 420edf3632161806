-- Approved loans by days-overdue bucket of their summary positions, with principal at 2026-06-15.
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
), pairs AS (
    SELECT DISTINCT
        CASE WHEN d IS NULL THEN 6 WHEN d = 0 THEN 1 WHEN d <= 30 THEN 2 WHEN d <= 60 THEN 3
             WHEN d <= 90 THEN 4 ELSE 5 END AS bucket_order,
        CASE WHEN d IS NULL THEN 'unknown' WHEN d = 0 THEN 'current' WHEN d <= 30 THEN '1-30'
             WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90' ELSE '91+' END AS bucket,
        loan_id
    FROM (
        SELECT CASE WHEN p.days_overdue < 0 THEN 0 ELSE p.days_overdue END AS d, l.loan_id
        FROM positions p JOIN loans l ON l.account = p.account
        WHERE p.drawdown_no = -1 AND coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
    )
)
SELECT pairs.bucket_order, pairs.bucket, count(*) AS loans,
       CAST(sum(coalesce(g.principal_balance, 0)) AS DECIMAL(38, 2)) AS principal_balance,
       CAST(sum(coalesce(g.principal_overdue, 0)) AS DECIMAL(38, 2)) AS principal_overdue
FROM pairs LEFT JOIN aging g ON g.loan_id = pairs.loan_id
GROUP BY pairs.bucket_order, pairs.bucket
