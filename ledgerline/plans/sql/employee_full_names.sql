-- Trimmed name parts (Unicode white space included) joined by single spaces, NULL parts skipped.
SELECT employee_id,
       concat_ws(' ',
           regexp_replace(given_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
           regexp_replace(first_surname, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
           regexp_replace(second_surname, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
       ) AS employee_name
FROM employees
