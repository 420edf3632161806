-- Per UTC day and event type: entries and distinct subject accounts.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS log_date, log_type_id,
       count(*) AS entries, count(DISTINCT account) AS accounts
FROM audit_log GROUP BY 1, 2
