-- Final per-account increase figures over the whole audit log.
SELECT account,
       max(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS last_increase,
       max(coalesce(CAST(trim(note) AS DOUBLE), 0.0)) AS largest_increase,
       count(*) AS increases
FROM audit_log
WHERE log_type_id = 16 AND account IS NOT NULL
GROUP BY account
