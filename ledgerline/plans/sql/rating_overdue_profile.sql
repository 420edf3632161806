-- Per rating as stored: summary positions, overdue ones and their total balance.
SELECT rating, count(*) AS positions, count(*) FILTER (WHERE days_overdue > 0) AS overdue,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(38, 2)) AS balance
FROM positions WHERE drawdown_no = -1
GROUP BY rating
