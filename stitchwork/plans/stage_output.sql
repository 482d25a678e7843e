-- Per month and stage: pieces, people and pay, and how long the batches that left the stage had stayed.
WITH led AS (SELECT DISTINCT ON (id) * FROM work_records),
o AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, stage, CAST(sum(quantity) AS BIGINT) AS pieces,
             count(DISTINCT employee_id) AS workers, CAST(sum(total_amount) AS DECIMAL(38,2)) AS pay FROM led GROUP BY ALL),
p AS (SELECT * FROM (VALUES ('cutting', 1), ('sewing', 2), ('ironing', 3), ('packing', 4), ('completed', 5)) AS v(stage, place)),
s AS (SELECT l.batch_id, l.stage, b.current_stage, min(l.created_at) AS a, max(l.created_at) AS z
      FROM led l JOIN batches b ON b.id = l.batch_id GROUP BY ALL),
h AS (SELECT CAST(date_trunc('month', z) AS DATE) AS month, s.stage, (epoch_us(z) - epoch_us(a)) / 3.6e9 AS hours
      FROM s JOIN p ON p.stage = s.stage JOIN p q ON q.stage = s.current_stage WHERE q.place > p.place),
m AS (SELECT month, stage, count(*) AS batches_left, list_sort(list(hours)) AS hs FROM h GROUP BY ALL)
SELECT o.*, coalesce(batches_left, 0) AS batches_left, (hs[(batches_left + 1) // 2] + hs[(batches_left + 2) // 2]) / 2 AS median_hours
FROM o LEFT JOIN m USING (month, stage)
