-- Active staff with a role, paired with every band of their role containing their lag-day factor.
WITH f AS (
    SELECT employee_id, max(CASE WHEN bucket = 'B1' THEN factor ELSE 0.0 END) AS factor
    FROM factor_history
    WHERE created_at >= TIMESTAMPTZ '2026-06-12 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-13 00:00:00+00'
    GROUP BY employee_id
), staff AS (
    SELECT e.employee_id, e.role_id, coalesce(f.factor, 0.0) AS factor
    FROM employees e LEFT JOIN f ON f.employee_id = e.employee_id
    WHERE e.left_on IS NULL AND e.role_id IS NOT NULL
)
SELECT s.employee_id, s.role_id, s.factor, b.code AS band_code, b.range_start, b.range_end
FROM staff s
JOIN catalog_codes b ON b.catalog = 'allowance_band' AND b.id = s.role_id
    AND s.factor BETWEEN b.range_start AND b.range_end
