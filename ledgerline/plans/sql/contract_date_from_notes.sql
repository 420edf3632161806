-- Contract date per approved loan and previous-date entry: the note's day/month/year, else the loan's date.
SELECT l.loan_id, p.log_id AS previous_log_id,
       CASE
           WHEN p.note IS NULL THEN l.contract_date
           WHEN regexp_full_match(p.note, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND try_strptime(p.note, '%d/%m/%Y') IS NOT NULL
               THEN CAST(strptime(p.note, '%d/%m/%Y') AS DATE)
           ELSE error('unparseable date note ' || p.note)
       END AS contract_date
FROM loans l
LEFT JOIN audit_log p ON p.account = l.account
    AND p.log_type_id = (SELECT id FROM catalog_codes WHERE catalog = 'log_type' AND code = 'CRE_FECHA_ANTERIOR')
WHERE coalesce(l.validated, 0) = 3 AND coalesce(l.reviewed, 0) = 3
