-- Client-type name of every summary position.
SELECT p.account, p.client_type_id,
       (SELECT c.description FROM catalog_codes c WHERE c.catalog = 'client_type' AND c.id = p.client_type_id)
           AS client_type
FROM positions p
WHERE p.drawdown_no = -1
