-- Advance requests with names: pending first, then newest.
SELECT a.id, a.employee_id, e.full_name AS employee_name, a.amount, a.comment, a.status, a.admin_comment,
       a.created_at, a.resolved_at,
       CAST(row_number() OVER (ORDER BY CASE WHEN a.status = 'pending' THEN 0 ELSE 1 END, a.created_at DESC, a.id)
            AS INTEGER) AS pos
FROM advance_requests a JOIN employees e ON e.id = a.employee_id
