-- Per running batch, cost and profit once its open tasks are finished at their current rates.
WITH led AS (SELECT DISTINCT ON (id) id, batch_id, total_amount FROM work_records),
e AS (SELECT batch_id, sum(amount) AS s FROM expenses GROUP BY batch_id),
w AS (SELECT batch_id, sum(total_amount) AS s FROM led GROUP BY batch_id),
o AS (SELECT batch_id, sum(planned_quantity - completed_quantity) AS pieces,
             sum((planned_quantity - completed_quantity) * rate_per_unit) AS pay
      FROM tasks WHERE status IN ('pending', 'in_progress') AND planned_quantity > completed_quantity GROUP BY batch_id),
b AS (
  SELECT b.id AS batch_id, CAST(coalesce(b.fabric_cost, 0) + coalesce(e.s, 0) + coalesce(w.s, 0) AS DECIMAL(38,2)) AS total_cost,
         CAST(coalesce(o.pieces, 0) AS BIGINT) AS open_pieces, CAST(coalesce(o.pay, 0) AS DECIMAL(38,2)) AS open_pay,
         CAST(b.sale_price_per_unit * coalesce(nullif(b.actual_quantity, 0), b.planned_quantity) AS DECIMAL(38,2)) AS revenue
  FROM batches b LEFT JOIN e ON e.batch_id = b.id LEFT JOIN w ON w.batch_id = b.id LEFT JOIN o ON o.batch_id = b.id
  WHERE b.status IN ('active', 'paused'))
SELECT *, total_cost + open_pay AS forecast_cost, revenue - total_cost - open_pay AS forecast_profit FROM b
