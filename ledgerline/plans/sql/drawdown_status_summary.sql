-- Per drawdown status: drawdowns, loans and first and last UTC creation dates.
SELECT d.status_id,
       (SELECT max(c.code) FROM catalog_codes c WHERE c.catalog = 'drawdown_status' AND c.id = d.status_id)
           AS status_code,
       count(*) AS drawdowns, count(DISTINCT d.loan_id) AS loans,
       min(CAST(d.created_at AT TIME ZONE 'UTC' AS DATE)) AS first_created,
       max(CAST(d.created_at AT TIME ZONE 'UTC' AS DATE)) AS last_created
FROM drawdowns d GROUP BY d.status_id
