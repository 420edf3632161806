-- Calendar fields of each loan's contract date; ISO week with calendar year.
SELECT loan_id, contract_date,
       CAST(date_trunc('week', contract_date) AS DATE) AS week_start,
       CAST(date_trunc('week', contract_date) AS DATE) + 6 AS week_end,
       CAST(week(contract_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('month', contract_date) AS DATE) AS month_start,
       last_day(contract_date) AS month_end,
       CAST(month(contract_date) AS INTEGER) AS month,
       CAST(year(contract_date) AS INTEGER) AS year
FROM loans
