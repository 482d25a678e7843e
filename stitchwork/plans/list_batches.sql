-- Live batches, newest first.
SELECT id, name, client_name, product_type, current_stage, status, planned_quantity, actual_quantity,
       created_by, created_at, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS pos
FROM batches WHERE status NOT IN ('archived', 'cancelled')
