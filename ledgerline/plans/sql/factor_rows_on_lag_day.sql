-- Factor rows created on 2026-06-12 (UTC), ten days before 2026-06-22.
SELECT employee_id, bucket, factor, created_at
FROM factor_history
WHERE created_at >= TIMESTAMPTZ '2026-06-12 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-13 00:00:00+00'
