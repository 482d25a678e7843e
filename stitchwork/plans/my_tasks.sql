-- Each employee's tasks with batch name and earnings, in work order.
SELECT t.employee_id, t.id AS task_id, t.batch_id, b.name AS batch_name, t.stage, t.planned_quantity,
       t.completed_quantity, t.rate_per_unit, t.status,
       CAST(t.completed_quantity * t.rate_per_unit AS DECIMAL(38,2)) AS earned,
       CAST(row_number() OVER (PARTITION BY t.employee_id ORDER BY
            CASE t.status WHEN 'in_progress' THEN 0 WHEN 'pending' THEN 1 ELSE 2 END, t.created_at DESC, t.id) AS INTEGER) AS pos
FROM tasks t JOIN batches b ON b.id = t.batch_id
