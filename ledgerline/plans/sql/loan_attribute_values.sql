-- Decoded payment frequency and funding source per approved loan.
WITH freq AS (
    SELECT loan_id, count(*) AS n, max(value) AS v FROM loan_attrs
    WHERE drawdown_no IS NULL
      AND concept_id = (SELECT id FROM catalog_codes WHERE catalog = 'concept' AND code = 'CRE_CLV_FRE_PAG')
    GROUP BY loan_id
), fund AS (
    SELECT loan_id, count(*) AS n, max(value) AS v FROM loan_attrs
    WHERE drawdown_no IS NULL
      AND concept_id = (SELECT id FROM catalog_codes WHERE catalog = 'concept' AND code = 'CRE_FTE_FDO')
    GROUP BY loan_id
)
SELECT l.loan_id,
       CASE WHEN coalesce(freq.n, 0) > 1 OR coalesce(fund.n, 0) > 1
            THEN error('conflicting attributes for loan ' || l.loan_id)
            ELSE (SELECT c.description FROM catalog_codes c WHERE c.catalog = 'frequency' AND c.code = freq.v)
       END AS payment_period,
       fund.v AS funding_source
FROM loans l
LEFT JOIN freq ON freq.loan_id = l.loan_id
LEFT JOIN fund ON fund.loan_id = l.loan_id
WHERE coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
