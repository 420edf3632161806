-- Every audit-log row once, with its UTC event day.
SELECT log_id, log_type_id, account, note, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS log_date
FROM audit_log
