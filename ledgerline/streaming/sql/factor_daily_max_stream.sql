-- Final per staff member and UTC day bucket factor over the whole factor history.
SELECT employee_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS factor_date,
       max(CASE WHEN bucket = 'B1' THEN factor ELSE 0.0 END) AS factor
FROM factor_history
GROUP BY 1, 2
