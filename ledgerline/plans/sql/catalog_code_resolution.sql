-- Ids of the business codes; NULL when missing, an error when listed twice.
SELECT p.catalog, p.code,
       CASE WHEN count(c.id) > 1 THEN error('duplicate code ' || p.code) ELSE max(c.id) END AS id
FROM (VALUES ('concept', 'CRE_CLV_FRE_PAG'), ('concept', 'CRE_FTE_FDO'), ('concept', 'ETIQ_CRED'),
             ('log_type', 'CRE_FECHA_NUEVA'), ('log_type', 'CRE_FECHA_ANTERIOR'),
             ('drawdown_status', 'ACT'), ('concept', 'SIN_CODIGO')) AS p(catalog, code)
LEFT JOIN catalog_codes c ON c.catalog = p.catalog AND c.code = p.code
GROUP BY p.catalog, p.code
