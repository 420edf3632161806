-- Per collector: approved loans assigned through summary positions, overdue principal, worst days overdue.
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
), rows AS (
    SELECT p.collector_id, l.loan_id, p.days_overdue
    FROM positions p
    JOIN loans l ON l.account = p.account
    WHERE p.drawdown_no = -1 AND coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
), pairs AS (
    SELECT DISTINCT collector_id, loan_id FROM rows
), money AS (
    SELECT pairs.collector_id, count(*) AS accounts,
           CAST(sum(coalesce(g.principal_overdue, 0)) AS DECIMAL(38, 2)) AS principal_overdue
    FROM pairs LEFT JOIN aging g ON g.loan_id = pairs.loan_id
    GROUP BY pairs.collector_id
), worst AS (
    SELECT collector_id, max(CASE WHEN days_overdue < 0 THEN 0 ELSE days_overdue END) AS max_days_overdue
    FROM rows GROUP BY collector_id
)
SELECT money.collector_id, money.accounts, money.principal_overdue, worst.max_days_overdue
FROM money JOIN worst ON money.collector_id IS NOT DISTINCT FROM worst.collector_id
