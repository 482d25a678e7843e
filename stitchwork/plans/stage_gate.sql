-- Unfinished tasks of each batch's current stage, and the next stage.
WITH o AS (SELECT batch_id, stage, count(*) AS n FROM tasks
           WHERE status IN ('pending', 'in_progress') AND stage <> 'technologist' GROUP BY batch_id, stage)
SELECT b.id AS batch_id, b.current_stage,
       CASE WHEN b.current_stage = 'completed' THEN 0 ELSE coalesce(o.n, 0) END AS open_tasks,
       CASE WHEN b.current_stage = 'completed' THEN false ELSE coalesce(o.n, 0) > 0 END AS needs_force,
       CASE b.current_stage WHEN 'cutting' THEN 'sewing' WHEN 'sewing' THEN 'ironing'
            WHEN 'ironing' THEN 'packing' WHEN 'packing' THEN 'completed' END AS next_stage
FROM batches b LEFT JOIN o ON o.batch_id = b.id AND o.stage = b.current_stage
