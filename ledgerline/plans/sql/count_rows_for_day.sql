-- Positions per run date and per process date for each day of June 2026.
WITH days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS t(d)
)
SELECT days.run_date,
       (SELECT count(*) FROM positions p WHERE p.run_date = days.run_date) AS row_count,
       (SELECT count(*) FROM positions p WHERE p.process_date = days.run_date) AS process_rows
FROM days
