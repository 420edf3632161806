-- Distinct rows of the book of positions with the recorded days between which they stood in it.
WITH days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT unnest([DATE '2026-06-07', DATE '2026-06-14', DATE '2026-06-21', DATE '2026-06-28', DATE '2026-06-30']) AS day)
), book AS (
    SELECT day, next_day, p.* FROM days JOIN positions p ON p.run_date <= day
    QUALIFY rank() OVER (PARTITION BY day, account, drawdown_no ORDER BY p.run_date DESC, p.process_date DESC) = 1
), counted AS (
    SELECT *, count(*) AS copies FROM book GROUP BY ALL
), runs AS (
    SELECT *, lag(next_day) OVER w IS DISTINCT FROM day OR lag(copies) OVER w <> copies AS starts
    FROM counted
    WINDOW w AS (PARTITION BY account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id, balance,
                 run_date, process_date ORDER BY day)
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (
        PARTITION BY account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id, balance,
        run_date, process_date ORDER BY day) AS run
    FROM runs
)
SELECT account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id, balance, run_date, process_date,
       copies, min(day) AS valid_from,
       CAST(CASE WHEN count(next_day) = count(*) THEN max(next_day) - 1 END AS DATE) AS valid_to
FROM numbered
GROUP BY account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id, balance, run_date, process_date, copies, run
