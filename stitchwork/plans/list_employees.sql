-- Staff list without secret fields, by name in code-point order.
SELECT id, full_name, phone, role, status, lang, locked_until, created_at, dismissed_at,
       CAST(row_number() OVER (ORDER BY full_name COLLATE "C", id) AS INTEGER) AS pos
FROM employees
