-- Each batch's tasks per stage, oldest first.
SELECT batch_id, stage, CAST(list_position(['cutting', 'sewing', 'ironing', 'packing', 'technologist'], stage) AS INTEGER) AS stage_pos,
       list({'id': id, 'employee_id': employee_id, 'planned_quantity': planned_quantity, 'completed_quantity': completed_quantity,
             'rate_per_unit': rate_per_unit, 'status': status, 'created_at': created_at} ORDER BY created_at, id) AS tasks
FROM tasks GROUP BY batch_id, stage
