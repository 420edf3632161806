-- Approved loans missing from the report header and the first partner they lack.
WITH e AS (
    SELECT * FROM loans WHERE coalesce(validated, 0) = 3 AND coalesce(reviewed, 0) = 3
), header AS (
    SELECT DISTINCT l.loan_id
    FROM e l
    JOIN catalog_codes s ON s.catalog = 'scheme' AND s.id = l.scheme_id
    JOIN applications a ON a.application_id = l.application_id
    JOIN catalog_codes pr ON pr.catalog = 'product' AND pr.id = a.product_id
    JOIN positions p ON p.account = l.account AND p.drawdown_no = -1
)
SELECT e.loan_id,
       CASE
           WHEN NOT EXISTS (SELECT 1 FROM catalog_codes s WHERE s.catalog = 'scheme' AND s.id = e.scheme_id)
               THEN 'no_scheme'
           WHEN NOT EXISTS (SELECT 1 FROM applications a WHERE a.application_id = e.application_id)
               THEN 'no_application'
           WHEN NOT EXISTS (SELECT 1 FROM applications a JOIN catalog_codes c
                                ON c.catalog = 'product' AND c.id = a.product_id
                            WHERE a.application_id = e.application_id)
               THEN 'no_product'
           WHEN NOT EXISTS (SELECT 1 FROM positions p WHERE p.account = e.account AND p.drawdown_no = -1)
               THEN 'no_summary_position'
       END AS reason
FROM e
WHERE e.loan_id NOT IN (SELECT loan_id FROM header)
