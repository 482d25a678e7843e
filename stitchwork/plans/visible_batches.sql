-- Live batches each active non-manager created or holds a task in.
WITH live AS (SELECT id, created_by FROM batches WHERE status NOT IN ('archived', 'cancelled')),
pairs AS (SELECT created_by AS employee_id, id AS batch_id FROM live WHERE created_by IS NOT NULL
          UNION SELECT t.employee_id, t.batch_id FROM tasks t JOIN live ON live.id = t.batch_id)
SELECT DISTINCT p.employee_id, p.batch_id FROM pairs p JOIN employees e ON e.id = p.employee_id
WHERE e.status = 'active' AND e.role NOT IN ('admin', 'technologist')
