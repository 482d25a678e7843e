SELECT employee_id, id, amount, comment, status, admin_comment, created_at, resolved_at,
       row_number() OVER (PARTITION BY employee_id ORDER BY created_at DESC, id) AS pos
FROM advance_requests
