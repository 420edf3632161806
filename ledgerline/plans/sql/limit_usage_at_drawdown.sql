-- Credit limit and principal in use at every drawdown that is not cancelled.
WITH live AS (
    SELECT loan_id, drawdown_no, created_at, row_number() OVER () AS n FROM drawdowns
    WHERE status_id <> 0 AND drawdown_no IS NOT NULL AND created_at IS NOT NULL
), steps AS (
    SELECT l.loan_id, a.created_at, sum(coalesce(CAST(trim(a.note) AS DOUBLE), 0)) AS increase
    FROM loans l JOIN audit_log a ON a.account = l.account AND a.log_type_id = 16
    GROUP BY ALL
), owed AS (
    SELECT installment_id, sum(amount) AS principal FROM installment_lines WHERE concept_id = 47 GROUP BY ALL
), used AS (
    SELECT v.n, sum(o.principal) AS in_use
    FROM live v JOIN installments i ON i.loan_id = v.loan_id JOIN owed o USING (installment_id)
    WHERE i.status <> 'CANC'
      AND EXISTS (FROM live d WHERE d.loan_id = i.loan_id AND d.drawdown_no = i.drawdown_no AND d.created_at <= v.created_at)
      AND (i.paid_date >= CAST(v.created_at AS DATE) OR (i.paid_date IS NULL AND i.status <> 'PAG'))
    GROUP BY ALL
), raised AS (
    SELECT v.n, sum(s.increase) AS increase FROM live v JOIN steps s ON s.loan_id = v.loan_id AND s.created_at <= v.created_at GROUP BY ALL
)
SELECT v.loan_id, v.drawdown_no, v.created_at, CAST(l.amount AS DOUBLE) + coalesce(r.increase, 0) AS credit_limit,
       CAST(coalesce(u.in_use, 0) AS DECIMAL(38, 2)) AS in_use,
       coalesce(u.in_use, 0) > CAST(l.amount AS DOUBLE) + coalesce(r.increase, 0) AS over_limit
FROM live v LEFT JOIN loans l USING (loan_id) LEFT JOIN used u USING (n) LEFT JOIN raised r USING (n)
