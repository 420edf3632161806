-- Per creation week (Monday, UTC) and role: staff paid and total allowance.
SELECT CAST(date_trunc('week', CAST(a.created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       e.role_id, count(DISTINCT a.employee_id) AS staff, CAST(sum(a.allowance) AS BIGINT) AS total_allowance
FROM allowance a JOIN employees e ON e.employee_id = a.employee_id
WHERE a.created_at IS NOT NULL
GROUP BY 1, 2
