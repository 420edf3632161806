-- Live (not cancelled) drawdowns per loan, 0 when none.
SELECT l.loan_id,
       (SELECT count(*) FROM drawdowns d
        WHERE d.loan_id = l.loan_id AND d.status_id IS NOT NULL AND d.status_id <> 0) AS drawdowns
FROM loans l
