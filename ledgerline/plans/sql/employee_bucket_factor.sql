-- Highest B1 factor per staff member on 2026-06-12 (UTC); other buckets count as 0.0.
SELECT employee_id, max(CASE WHEN bucket = 'B1' THEN factor ELSE 0.0 END) AS factor
FROM factor_history
WHERE created_at >= TIMESTAMPTZ '2026-06-12 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-13 00:00:00+00'
GROUP BY employee_id
