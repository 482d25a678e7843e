-- Five newest live batches.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS pos, id, name, current_stage, status,
       planned_quantity
FROM batches WHERE status NOT IN ('archived', 'cancelled') ORDER BY created_at DESC, id LIMIT 5
