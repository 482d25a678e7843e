-- Per batch cost, unit cost, revenue, profit and margin; ratios in scaled integers, half up.
WITH led AS (SELECT DISTINCT ON (id) id, batch_id, total_amount FROM work_records),
e AS (SELECT batch_id, sum(amount) AS s FROM expenses WHERE batch_id IS NOT NULL GROUP BY batch_id),
w AS (SELECT batch_id, sum(total_amount) AS s FROM led GROUP BY batch_id),
b AS (
  SELECT b.id AS batch_id,
         CASE WHEN b.actual_quantity IS NOT NULL AND b.actual_quantity <> 0 THEN b.actual_quantity
              ELSE b.planned_quantity END AS qty,
         CAST(coalesce(e.s, 0) AS DECIMAL(38,2)) AS expense_total,
         CAST(coalesce(w.s, 0) AS DECIMAL(38,2)) AS work_total,
         CAST(coalesce(b.fabric_cost, 0) + coalesce(e.s, 0) + coalesce(w.s, 0) AS DECIMAL(38,2)) AS total_cost,
         coalesce(b.fabric_cost_usd, 0) AS fusd, b.sale_price_per_unit AS price
  FROM batches b LEFT JOIN e ON e.batch_id = b.id LEFT JOIN w ON w.batch_id = b.id),
r AS (SELECT *, CAST(price * qty AS DECIMAL(38,2)) AS revenue FROM b),
p AS (SELECT *, CAST(revenue - total_cost AS DECIMAL(38,2)) AS profit FROM r)
SELECT batch_id, qty, expense_total, work_total, total_cost,
  CASE WHEN qty > 0 THEN CAST(sign(total_cost) * ((abs(CAST(total_cost * 100 AS HUGEINT)) * 10000 * 2 + qty)
       // (2 * qty)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS unit_cost,
  CASE WHEN qty > 0 THEN CAST(sign(fusd) * ((abs(CAST(fusd * 100 AS HUGEINT)) * 10000 * 2 + qty)
       // (2 * qty)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS unit_fabric_usd,
  revenue, profit,
  CASE WHEN revenue > 0 THEN CAST(sign(profit) * ((abs(CAST(profit * 100 AS HUGEINT)) * 100000000 * 2
       + CAST(revenue * 100 AS HUGEINT)) // (2 * CAST(revenue * 100 AS HUGEINT))) AS DECIMAL(38,0))
       * CAST(0.000001 AS DECIMAL(7,6)) END AS margin
FROM p
