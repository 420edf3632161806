-- Per contract month and months on the books: approved loans ever 30 days overdue by then.
WITH bad AS (
    SELECT i.loan_id, min(i.due_date + 30) AS bad_on FROM installments i
    WHERE i.status IS DISTINCT FROM 'CANC'
        AND (i.paid_date > i.due_date + 30 OR (i.paid_date IS NULL AND i.status IS DISTINCT FROM 'PAG'))
        AND EXISTS (SELECT 1 FROM drawdowns x
            WHERE x.loan_id = i.loan_id AND x.drawdown_no = i.drawdown_no AND x.status_id <> 0)
    GROUP BY i.loan_id
)
SELECT CAST(date_trunc('month', l.contract_date) AS DATE) AS cohort, CAST(m AS INTEGER) AS months_on_book,
    count(*) AS loans, count(*) FILTER (bad_on <= l.contract_date + to_months(CAST(m AS INTEGER))) AS bad_loans,
    bad_loans / loans AS bad_share
FROM loans l LEFT JOIN bad USING (loan_id), range(1, 25) g(m)
WHERE l.validated = 3 AND l.reviewed = 3 AND l.contract_date IS NOT NULL
    AND date_trunc('month', l.contract_date) + to_months(CAST(m AS INTEGER)) <= DATE '2026-06-01'
GROUP BY ALL
