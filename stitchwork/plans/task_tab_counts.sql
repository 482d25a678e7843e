-- Open and finished tasks per employee.
SELECT employee_id,
       count(*) FILTER (WHERE status IN ('pending', 'in_progress')) AS open_tasks,
       count(*) FILTER (WHERE status IN ('completed', 'cancelled')) AS finished_tasks
FROM tasks GROUP BY employee_id
