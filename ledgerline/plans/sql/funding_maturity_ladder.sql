-- What approved loans owe per funding source and month of the due date, at 2026-06-15.
WITH source AS (
    SELECT loan_id, min(value) AS funding_source FROM loan_attrs
    WHERE drawdown_no IS NULL AND concept_id = (SELECT id FROM catalog_codes WHERE catalog = 'concept' AND code = 'CRE_FTE_FDO')
    GROUP BY loan_id HAVING count(DISTINCT value) = 1
), joined AS (
    SELECT d.loan_id, s.funding_source, l.concept_id, l.amount - l.paid AS owed,
           CASE WHEN i.due_date >= DATE '2026-06-15' THEN CAST(date_trunc('month', i.due_date) AS DATE) END AS due_month
    FROM drawdowns d
    JOIN installments i ON i.loan_id = d.loan_id AND i.drawdown_no = d.drawdown_no
    JOIN installment_lines l ON l.installment_id = i.installment_id
    JOIN loans n ON n.loan_id = d.loan_id AND coalesce(n.validated, 0) = 3 AND coalesce(n.reviewed, 0) = 3
    LEFT JOIN source s ON s.loan_id = d.loan_id
    WHERE d.status_id <> 0
), rungs AS (
    SELECT funding_source, due_month, count(DISTINCT loan_id) AS loans,
           coalesce(sum(owed) FILTER (concept_id = 47), 0) AS principal, coalesce(sum(owed) FILTER (concept_id IN (48, 49)), 0) AS interest
    FROM joined GROUP BY ALL
)
SELECT funding_source, due_month, loans, CAST(principal AS DECIMAL(38, 2)) AS principal, CAST(interest AS DECIMAL(38, 2)) AS interest,
       CAST(coalesce((SELECT sum(o.principal) FROM rungs o WHERE o.funding_source IS NOT DISTINCT FROM r.funding_source
                      AND o.due_month IS NOT NULL AND (r.due_month IS NULL OR o.due_month > r.due_month)), 0) AS DECIMAL(38, 2)) AS principal_later
FROM rungs r
