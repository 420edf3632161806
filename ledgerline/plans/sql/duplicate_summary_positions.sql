-- Accounts with more than one summary position row and their distinct whole rows.
SELECT account, count(*) AS summary_rows,
       count(DISTINCT (account, drawdown_no, days_overdue, rating, client_type_id, collector_id, advisor_id,
                       balance, run_date, process_date)) AS distinct_rows
FROM positions WHERE drawdown_no = -1
GROUP BY account HAVING count(*) > 1
