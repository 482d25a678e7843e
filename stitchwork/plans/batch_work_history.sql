-- Each batch's distinct ledger rows with worker names, newest first.
WITH led AS (SELECT DISTINCT ON (id) * FROM work_records)
SELECT l.batch_id, l.id, l.employee_id, e.full_name AS employee_name, l.stage, l.quantity, l.rate_per_unit,
       l.total_amount, l.created_at,
       CAST(row_number() OVER (PARTITION BY l.batch_id ORDER BY l.created_at DESC, l.id) AS INTEGER) AS pos
FROM led l JOIN employees e ON e.id = l.employee_id
