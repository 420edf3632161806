-- Active staff NOT IN the live allowance table.
SELECT employee_id FROM employees
WHERE left_on IS NULL AND employee_id NOT IN (SELECT employee_id FROM allowance)
