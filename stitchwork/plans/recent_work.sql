-- Five newest distinct ledger rows, then those with a known worker and batch.
WITH led AS (SELECT DISTINCT ON (id) * FROM work_records),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS pos FROM led
        ORDER BY created_at DESC, id LIMIT 5)
SELECT top.pos, top.id, e.full_name AS employee_name, b.name AS batch_name, top.quantity, top.total_amount,
       top.created_at
FROM top JOIN employees e ON e.id = top.employee_id JOIN batches b ON b.id = top.batch_id
