-- Moves of approved loans between days-overdue bands from one month end to the next.
WITH ends AS (
    SELECT last_day(CAST(m AS DATE)) AS d
    FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) g(m)
), due AS (
    SELECT i.* FROM installments i
    WHERE i.status IS DISTINCT FROM 'CANC' AND EXISTS (
        SELECT 1 FROM drawdowns x
        WHERE x.loan_id = i.loan_id AND x.drawdown_no = i.drawdown_no AND x.status_id <> 0)
), bands AS (
    SELECT l.loan_id, l.contract_date, ends.d,
        CASE WHEN min(due.due_date) IS NULL THEN 'current' WHEN ends.d - min(due.due_date) <= 30 THEN '1-30'
             WHEN ends.d - min(due.due_date) <= 60 THEN '31-60' WHEN ends.d - min(due.due_date) <= 90 THEN '61-90'
             ELSE '91+' END AS band
    FROM loans l CROSS JOIN ends
    LEFT JOIN due ON due.loan_id = l.loan_id AND due.due_date < ends.d
        AND (due.paid_date > ends.d OR (due.paid_date IS NULL AND due.status IS DISTINCT FROM 'PAG'))
    WHERE l.validated = 3 AND l.reviewed = 3
    GROUP BY l.loan_id, l.contract_date, ends.d
), moved AS (
    SELECT b.d AS month_end, a.band AS from_band, b.band AS to_band, count(*) AS loans
    FROM bands a JOIN bands b ON a.loan_id = b.loan_id AND b.d = last_day(a.d + 1)
    WHERE a.contract_date <= a.d
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_end, from_band) AS share FROM moved
