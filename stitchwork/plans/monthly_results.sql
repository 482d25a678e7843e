WITH ledger AS (SELECT DISTINCT ON (id) id, batch_id, total_amount FROM work_records),
work AS (SELECT batch_id, sum(total_amount) AS amount FROM ledger GROUP BY batch_id),
spent AS (SELECT batch_id, sum(amount) AS amount FROM expenses GROUP BY batch_id),
finished AS (
  SELECT CAST(date_trunc('month', b.completed_at) AS DATE) AS month,
         b.sale_price_per_unit * coalesce(nullif(b.actual_quantity, 0), b.planned_quantity) AS revenue,
         coalesce(b.fabric_cost, 0) + coalesce(w.amount, 0) + coalesce(s.amount, 0) AS cost, 0 AS overhead, 1 AS batches
  FROM batches b LEFT JOIN work w ON w.batch_id = b.id LEFT JOIN spent s ON s.batch_id = b.id
  WHERE b.completed_at IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', date) AS DATE), 0, 0, amount, 0 FROM expenses WHERE batch_id IS NULL)
SELECT month, CAST(sum(batches) AS BIGINT) AS batches, count(*) FILTER (revenue IS NULL) AS unpriced,
       coalesce(sum(revenue), 0) AS revenue, sum(cost) AS cost, sum(overhead) AS overhead,
       coalesce(sum(revenue), 0) - sum(cost) - sum(overhead) AS result
FROM finished GROUP BY month
