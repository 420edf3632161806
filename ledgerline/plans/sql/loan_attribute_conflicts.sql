-- Loans with two or more loan-level rows of one attribute concept.
WITH g AS (
    SELECT loan_id, concept_id, count(*) AS value_rows, count(DISTINCT value) AS distinct_values
    FROM loan_attrs WHERE drawdown_no IS NULL
    GROUP BY loan_id, concept_id
    HAVING count(*) >= 2
)
SELECT g.loan_id, g.concept_id, g.value_rows, g.distinct_values,
       EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = g.loan_id
               AND coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3) AS eligible
FROM g
