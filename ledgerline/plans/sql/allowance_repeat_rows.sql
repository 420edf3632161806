-- Staff with more than one live allowance row.
SELECT employee_id, count(*) AS row_count, min(created_at) AS first_created, max(created_at) AS last_created
FROM allowance GROUP BY employee_id HAVING count(*) > 1
