-- Distinct ledger rows per employee with the batch name, newest first.
WITH led AS (SELECT DISTINCT ON (id) * FROM work_records)
SELECT l.employee_id, l.id, l.batch_id, b.name AS batch_name, l.task_id, l.stage, l.quantity,
       l.rate_per_unit, l.total_amount, l.note, l.created_at,
       CAST(row_number() OVER (PARTITION BY l.employee_id ORDER BY l.created_at DESC, l.id) AS INTEGER) AS pos
FROM led l JOIN batches b ON b.id = l.batch_id
