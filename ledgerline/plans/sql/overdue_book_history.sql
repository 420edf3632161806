-- Every day's overdue book from its definition, then runs of equal days joined.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)),
kept AS (
    SELECT * FROM installments i
    WHERE status <> 'CANC'
      AND EXISTS (FROM loans l WHERE l.loan_id = i.loan_id AND coalesce(validated, 0) = 3 AND coalesce(reviewed, 0) = 3)
      AND EXISTS (FROM drawdowns d WHERE d.loan_id = i.loan_id AND d.drawdown_no = i.drawdown_no AND d.status_id <> 0)
), book AS (
    SELECT loan_id, day, count(*) AS open_installments, min(due_date) AS oldest_due
    FROM kept JOIN days ON due_date < day AND (paid_date > day OR (paid_date IS NULL AND status <> 'PAG'))
    GROUP BY ALL
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY loan_id, open_installments, oldest_due ORDER BY day) AS INTEGER) AS run FROM book
)
SELECT loan_id, min(day) AS valid_from, max(day) AS valid_to, open_installments, oldest_due
FROM runs GROUP BY loan_id, open_installments, oldest_due, run
