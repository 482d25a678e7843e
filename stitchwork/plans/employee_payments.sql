-- Payment history per employee, newest first.
SELECT employee_id, id, amount, type, date, batch_id, note, created_at,
       CAST(row_number() OVER (PARTITION BY employee_id ORDER BY created_at DESC, id) AS INTEGER) AS pos
FROM payments
