-- Credit-limit increase figures per loan account from log type 16.
WITH inc AS (
    SELECT account,
           max(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS last_increase,
           max(coalesce(CAST(trim(note) AS DOUBLE), 0.0)) AS largest_increase,
           count(*) AS increases
    FROM audit_log
    WHERE log_type_id = 16
    GROUP BY account
)
SELECT l.account, inc.last_increase, inc.largest_increase, coalesce(inc.increases, 0) AS increases
FROM loans l LEFT JOIN inc ON inc.account = l.account
