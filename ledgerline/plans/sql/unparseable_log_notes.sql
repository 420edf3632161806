-- Date notes (type 2) that are not day/month/year dates and amount notes (type 16) that are not numbers.
SELECT log_id, log_type_id, account, note
FROM audit_log
WHERE note IS NOT NULL AND (
    (log_type_id = 2 AND NOT (regexp_full_match(note, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                              AND try_strptime(note, '%d/%m/%Y') IS NOT NULL))
    OR (log_type_id = 16 AND TRY_CAST(trim(note) AS DOUBLE) IS NULL))
