-- Four working stages per batch: done, current or todo, and the shown quantity.
WITH s(stage, stage_pos) AS (VALUES ('cutting', 1), ('sewing', 2), ('ironing', 3), ('packing', 4)),
b AS (SELECT id, current_stage, coalesce(actual_quantity, planned_quantity) AS shown_quantity,
             CASE current_stage WHEN 'cutting' THEN 1 WHEN 'sewing' THEN 2 WHEN 'ironing' THEN 3
                  WHEN 'packing' THEN 4 WHEN 'completed' THEN 5 ELSE 0 END AS cur FROM batches)
SELECT b.id AS batch_id, s.stage, s.stage_pos,
       CASE WHEN b.current_stage = 'completed' OR (b.cur > 0 AND s.stage_pos < b.cur) THEN 'done'
            WHEN s.stage = b.current_stage THEN 'current' ELSE 'todo' END AS state,
       b.shown_quantity
FROM b CROSS JOIN s
