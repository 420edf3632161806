-- Greatest credit label over the active drawdowns of all loans of each loan's account.
WITH labels AS (
    SELECT l2.account, max(a.value) AS loan_label
    FROM loans l2
    JOIN drawdowns d ON d.loan_id = l2.loan_id
    JOIN loan_attrs a ON a.loan_id = d.loan_id AND a.drawdown_no = d.drawdown_no
    WHERE d.status_id IN (SELECT id FROM catalog_codes WHERE catalog = 'drawdown_status' AND code = 'ACT')
      AND a.concept_id = (SELECT id FROM catalog_codes WHERE catalog = 'concept' AND code = 'ETIQ_CRED')
    GROUP BY l2.account
)
SELECT l.account, labels.loan_label
FROM loans l LEFT JOIN labels ON labels.account = l.account
