-- Per UTC month: credit-limit increase entries, accounts and total amount.
SELECT CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month_start,
       count(*) AS entries, count(DISTINCT account) AS accounts,
       sum(coalesce(CAST(trim(note) AS DOUBLE), 0.0)) AS total_amount
FROM audit_log WHERE log_type_id = 16
GROUP BY 1
