-- Active employees by name.
SELECT id, full_name, role, CAST(row_number() OVER (ORDER BY full_name COLLATE "C", id) AS INTEGER) AS pos
FROM employees WHERE status = 'active'
