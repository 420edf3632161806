-- Days from the creation of each loan's highest-numbered drawdown (NULL number first) to 2026-06-15.
WITH ranked AS (
    SELECT loan_id, drawdown_no, created_at,
           row_number() OVER (PARTITION BY loan_id ORDER BY drawdown_no DESC NULLS FIRST, created_at DESC NULLS LAST) AS rn
    FROM drawdowns
)
SELECT l.loan_id, r.drawdown_no AS latest_drawdown_no,
       CAST(DATE '2026-06-15' - CAST(r.created_at AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS idle_days
FROM loans l LEFT JOIN ranked r ON r.loan_id = l.loan_id AND r.rn = 1
