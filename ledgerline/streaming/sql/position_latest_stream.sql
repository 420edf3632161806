-- Latest position per (account, drawdown): greatest run date, then process date; remaining ties
-- go to the greatest remaining columns in table order, NULL lowest.
SELECT account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id, balance,
       run_date, process_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY account, drawdown_no ORDER BY run_date DESC, process_date DESC,
        days_overdue DESC NULLS LAST, rating DESC NULLS LAST, client_type_id DESC NULLS LAST,
        collector_id DESC NULLS LAST, advisor_id DESC NULLS LAST, balance DESC NULLS LAST) AS rn
    FROM positions
)
WHERE rn = 1
