-- Expenses with batch names, overhead kept, newest date first.
SELECT x.id, x.batch_id, b.name AS batch_name, x.category, x.amount, x.description, x.date, x.created_at,
       CAST(row_number() OVER (ORDER BY x.date DESC, x.created_at DESC, x.id) AS INTEGER) AS pos
FROM expenses x LEFT JOIN batches b ON b.id = x.batch_id
