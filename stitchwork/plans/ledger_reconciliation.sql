-- Tasks whose stored counter differs from their booked work.
WITH led AS (SELECT DISTINCT ON (id) id, task_id, quantity FROM work_records),
l AS (SELECT task_id, sum(quantity) AS q, count(*) AS n FROM led GROUP BY task_id),
j AS (SELECT coalesce(t.id, l.task_id) AS task_id, t.completed_quantity,
             CAST(coalesce(l.q, 0) AS BIGINT) AS ledger_quantity, coalesce(l.n, 0) AS ledger_rows
      FROM tasks t FULL OUTER JOIN l ON l.task_id = t.id)
SELECT * FROM j WHERE completed_quantity IS NULL OR completed_quantity <> ledger_quantity
