-- Archived position rows per run date.
SELECT run_date, count(*) AS row_count FROM positions GROUP BY run_date
