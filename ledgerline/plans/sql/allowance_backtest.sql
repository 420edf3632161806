-- Who would have been paid on the Mondays since 2026-04-13: everyone once a month, when a band first fits.
WITH mondays AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2026-04-13', DATE '2026-06-30', INTERVAL 7 DAY) r(d)),
staff AS (
    SELECT employee_id, role_id FROM employees
    WHERE left_on IS NULL AND role_id IN (21, 22) AND role_id IN (SELECT id FROM catalog_codes WHERE catalog = 'role')
), factors AS (
    SELECT employee_id, CAST(created_at AS DATE) + 10 AS run_date, max(CASE WHEN bucket = 'B1' THEN factor ELSE 0.0 END) AS factor
    FROM factor_history GROUP BY ALL
), fitting AS (
    SELECT m.run_date, s.employee_id, coalesce(f.factor, 0.0) AS factor
    FROM staff s CROSS JOIN mondays m LEFT JOIN factors f ON f.employee_id = s.employee_id AND f.run_date = m.run_date
    JOIN catalog_codes b ON b.catalog = 'allowance_band' AND b.id = s.role_id
         AND coalesce(f.factor, 0.0) BETWEEN b.range_start AND b.range_end
)
SELECT run_date, employee_id, factor, CAST(1250 AS BIGINT) AS allowance
FROM fitting f
WHERE run_date = (SELECT min(run_date) FROM fitting g
                  WHERE g.employee_id = f.employee_id AND date_trunc('month', g.run_date) = date_trunc('month', f.run_date))
