-- Employees without secret fields.
SELECT id, full_name, phone, role, status, lang, locked_until, created_at, updated_at, dismissed_at
FROM employees
