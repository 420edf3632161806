-- Active staff of roles 21 and 22.
SELECT employee_id, role_id FROM employees WHERE left_on IS NULL AND role_id IN (21, 22)
