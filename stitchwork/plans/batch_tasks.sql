-- Each batch's tasks with assignee names, oldest first.
SELECT t.batch_id, t.id AS task_id, t.stage, t.employee_id, e.full_name AS employee_name, t.planned_quantity,
       t.completed_quantity, t.rate_per_unit, t.size, t.status,
       CAST(row_number() OVER (PARTITION BY t.batch_id ORDER BY t.created_at, t.id) AS INTEGER) AS pos
FROM tasks t JOIN employees e ON e.id = t.employee_id
