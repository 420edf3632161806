-- Credit limit periods of every loan, raised by the logged increases of its account.
WITH steps AS (
    SELECT l.loan_id, a.created_at, sum(coalesce(CAST(trim(a.note) AS DOUBLE), 0)) AS increase
    FROM loans l JOIN audit_log a ON a.account = l.account AND a.log_type_id = 16
    GROUP BY ALL
    UNION ALL SELECT loan_id, NULL, 0 FROM loans
), periods AS (
    SELECT loan_id, created_at AS valid_from, lead(created_at) OVER w AS valid_to, sum(increase) OVER w AS raised
    FROM steps WINDOW w AS (PARTITION BY loan_id ORDER BY created_at NULLS FIRST)
)
SELECT p.*, CAST(l.amount AS DOUBLE) + raised AS credit_limit FROM periods p JOIN loans l USING (loan_id)
