-- Five newest pending advance requests, then those with a known requester.
WITH top AS (SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS pos
             FROM advance_requests WHERE status = 'pending' ORDER BY created_at DESC, id LIMIT 5)
SELECT top.pos, top.id, e.full_name AS employee_name, top.amount, top.status, top.created_at
FROM top JOIN employees e ON e.id = top.employee_id
