-- The audit log read back from its extract: the same rows and values.
SELECT log_id, log_type_id, account, note, created_at FROM audit_log
